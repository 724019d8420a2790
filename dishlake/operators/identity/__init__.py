"""Resolve each incoming row to a restaurant, as if rows were applied sequentially in load order.

Within its platform, a row is first matched by external id, which updates the restaurant's name.
Otherwise it is matched by name, which updates the restaurant's external id. If neither matches, a
new restaurant is inserted. Renaming to a name already in use is a *name conflict* and changes
nothing.

``resolver``  resolves most names with an aggregation and a join, and flags the rest as contested
``runs``      drops consecutive duplicates from the contested rows and splits the rest into slices
``replay``    replays the slices in parallel until they converge
``handover``  computes the initial restaurant state of each slice
``slices``    applies the matching rules to one slice within a task
"""

NAME_KEY_COLUMNS = ["platform_id", "restaurant_name"]
EXTERNAL_KEY_COLUMNS = ["platform_id", "external_id"]
NAME_AND_EXTERNAL_ID_COLUMNS = [*NAME_KEY_COLUMNS, "external_id"]
RESTAURANT_COLUMNS = [*NAME_AND_EXTERNAL_ID_COLUMNS, "restaurant_id"]
