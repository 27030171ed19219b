"""Iterative graph algorithms as joins and aggregations over an edge table (`src`, `dst`, ...).

Node ids are integers. Edges and node state stay distributed. Each pass is materialized to the
shared scratch folder, which truncates lineage and limits recomputation after an executor loss to
one pass. Only a few aggregates per pass are collected to the driver, to check for convergence.
"""
