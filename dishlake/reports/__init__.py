"""Reports implemented as lazy DataFrame transformations.

Facts are aggregated before they are joined to dimensions. This avoids skew: partial aggregation
reduces even a restaurant with a third of all orders to one row per task before any shuffle. Join
hints are omitted so that Spark broadcasts a side only when its measured size allows.
"""
