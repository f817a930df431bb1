"""The batch pipeline: Bronze to Silver, the quality gate, and Silver to Gold."""
