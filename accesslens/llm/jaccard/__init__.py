"""Exact Jaccard self-join on word shingles, using set-relation skipping (Wang et al., VLDB 2017).

1. `shingles`: deduplicate identical sets and drop shingles that occur in only one set.
2. `families`: delta-encode similar sets against a common pivot, in clusters of bounded size.
3. `twins`: collapse sets that have the same overlap with every other set, to join them once.
4. `skip_index`: generate candidates by probing a prefix index, with positional block skipping.
5. `overlaps`: derive each set's overlaps from those computed for its pivot.
6. `join`: count links and build connected components without materializing the linked pairs.

The result is exact up to 64-bit hash collisions.
"""
