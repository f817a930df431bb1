"""Entry point for `python -m txlens` and `spark-submit`."""

import sys

from txlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
