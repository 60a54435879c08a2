"""DataFrame transformations: cleaning, identity, rollups, matrices, comparisons and audits.

Operators with a `within` argument group by those columns, usually a period folder, and treat each
group as an independent dataset, so any number of periods can be processed in a single pass.
"""
