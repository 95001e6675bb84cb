"""Ordered feature columns for each model.

Order matters: it determines the position of each weight, and ties between tree splits go to the
earlier feature.
"""

CARD_FEATURES = (*(f"v{number}" for number in range(1, 29)), "amount")

COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# Trip columns that every duration model uses without transformation.
TRIP_MEASURES = ("vendor_id", "passenger_count", *COORDINATES)

# Feature sets for the three duration models: all numeric without distance, with a categorical
# flag, and the set used by stored trees and equal-width trees.
CONTINUOUS_FEATURES = (*TRIP_MEASURES, "pickup_hour", "flag")
INDEXED_FEATURES = (*TRIP_MEASURES, "flag_index", "pickup_hour", "plain_km")
TREE_FEATURES = (*TRIP_MEASURES, "flag", "pickup_hour", "pickup_weekday", "distance_km")
