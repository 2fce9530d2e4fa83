"""Graph algorithms for networks in which two nodes have an edge if they share a group.

The graph is given as *memberships*: distinct rows of a long ``node`` and a ``group`` of any
type. A null group creates no edges, but its node is included in the results. Memberships are read
several times, so materialize them first.

Where possible, messages are passed from nodes to groups and back. That costs one row per
membership, whereas an edge list is quadratic in each group's size. For message-heavy algorithms,
small groups are first aggregated into weighted edges, and only large ones are kept as groups.
"""
