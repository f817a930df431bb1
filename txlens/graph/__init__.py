"""Graph algorithms over the network of payments between addresses.

Each iteration is a Spark job whose result is materialized to shared storage, which keeps query
plans short and limits recomputation after an executor loss to one step.
"""
