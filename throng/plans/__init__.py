"""Specialization plans: the order in which nodes are split, and the search for the stopping step.

Only per-node or per-step metrics are collected to the driver. Three properties limit the number of passes:

1. A node's score does not depend on the cut, so all nodes are scored once.
2. The split order depends only on the scores, regardless of the requested anonymity.
3. A split only subdivides groups, so anonymity never increases along that order, and one pass can
   evaluate many steps to find the first that violates the criterion.
"""
