"""Graph algorithms with zones as vertices and observed routes as edges.

Trips are first aggregated to one edge per route, so only that step scales with the trip count.
Each iteration joins and aggregates the edges, then checkpoints its result to the shared directory.
"""
