"""Domain constants: pollutant codes, weather groups and index breakpoints."""

from __future__ import annotations

# The six criteria pollutant parameter codes, in the column order of the
# combined forecast and index tables.
POLLUTANT_CODES: tuple[str, ...] = ("44201", "42401", "42101", "42602", "88502", "88101")

# Weather file groups and the feature column each becomes.
WEATHER_VARIABLES: tuple[str, ...] = ("WIND", "TEMP", "RH_DP", "PRESS")
WEATHER_FEATURE = {"WIND": "am_wind", "TEMP": "am_temp", "RH_DP": "am_rh", "PRESS": "am_press"}

# Feature order used by pollutant models.
POLLUTANT_MODEL_WEATHER: tuple[str, ...] = ("am_temp", "am_press", "am_wind", "am_rh")

# Air Quality Index breakpoints.  Index knots, shared by all pollutants
# (ozone uses the first six).
AQI_INDEX_KNOTS: tuple[float, ...] = (0, 51, 101, 151, 201, 301, 401, 500)

# Concentration knots per pollutant code, in the pollutant's own units.
AQI_CONCENTRATION_KNOTS: dict[str, tuple[float, ...]] = {
    "44201": (0, 0.055, 0.071, 0.086, 0.106, 0.201),
    "42401": (0, 36, 76, 186, 305, 605, 805, 1005),
    "42101": (0, 4.5, 9.5, 12.5, 15.5, 30.5, 40.5, 50.5),
    "42602": (0, 54, 101, 361, 650, 1250, 1650, 2050),
    "88101": (0, 12.1, 35.5, 55.5, 150.5, 250.5, 350.5, 500.5),
    "88502": (0, 12.1, 35.5, 55.5, 150.5, 250.5, 350.5, 500.5),
}

# Sub-index reported for a concentration at or above the last knot.
AQI_CAP: dict[str, float] = {
    "44201": 300.0,
    "42401": 499.0,
    "42101": 499.0,
    "42602": 499.0,
    "88101": 499.0,
    "88502": 499.0,
}

# Names the agency uses for the pollutant that defines a daily index.
DEFINING_PARAMETER_NAMES: dict[str, tuple[str, ...]] = {
    "Ozone": ("44201",),
    "SO2": ("42401",),
    "CO": ("42101",),
    "NO2": ("42602",),
    "PM2.5": ("88101", "88502"),
}

# Learners offered by the grouped model operators.
LEARNERS: tuple[str, ...] = ("decision_tree", "gbt", "linear", "random_forest")
