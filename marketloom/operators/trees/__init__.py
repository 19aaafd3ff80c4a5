"""Binary classification trees and random forests whose nodes are stored in a table.

Trees without a depth limit grow with their training data, so, unlike in MLlib, they are never collected in one process.
The design follows PLANET (Panda et al., 2009): the upper nodes (the *crown*), which hold too many rows for one task,
are split using distributed histogram aggregation; rows are then shuffled to the nodes below, and each of these subtrees
(*branches*) is built in a single task. Both phases apply the same split rules to the same bins, so the trees do not
depend on where the first phase ends, and hence neither on the size limits nor on the cluster.
"""
