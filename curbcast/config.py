"""Constants of the parking domain, kept in one place.

All of them are defaults of function parameters; none is read from the data.
"""

# Great-circle distances use a sphere of this radius, in miles.
SPHERE_RADIUS_MILES = 3963.0

# A walking distance is given in city blocks; one block is this many miles.
MILES_PER_BLOCK = 0.07

# Searches ask for 1 to 10 blocks.  The radius join is tuned for this many
# blocks; searches with a larger radius take an exact second path.
MAX_BLOCKS = 10

# Default destination (latitude, longitude) and radius of a station lookup.
DEFAULT_DESTINATION = (47.6205, -122.3493)
DEFAULT_RADIUS_MILES = 0.3

# Metres per mile, used for the distance shown to users.
METRES_PER_MILE = 1609.34

# The parking day is cut into 5-minute slots from 08:00 to 17:55.
SLOT_FIRST_MINUTE = 8 * 60
SLOT_MINUTES = 5
SLOTS_PER_DAY = 120

# Ranked stations are shown eight to a page.
PAGE_SIZE = 8

# Seasonal normal weather averages days within this many days of year.
SEASON_WINDOW_DAYS = 10

# Daily weather measures, in the order they are stored.
WEATHER_MEASURES = ("tmax", "tmin", "prcp", "snow", "snwd")

# Calendar harmonics: column and period.  dow has period 5 (working days),
# hr period 10 (the parking day), so weekend days and late hours wrap around.
HARMONIC_PLAN = (("doy", 365.25), ("dow", 5.0), ("hr", 10.0), ("min", 60.0))
HARMONICS = (1, 2)


def harmonic_names(plan=HARMONIC_PLAN, harmonics=HARMONICS):
    """Names of the harmonic columns: per column all sines, then all cosines."""
    return [
        f"{fn}_{column}_{h}"
        for column, _ in plan
        for fn in ("sin", "cos")
        for h in harmonics
    ]


HARMONIC_COLUMNS = tuple(harmonic_names())

# Features of the per-station logistic availability model.
MODEL_FEATURES = ("intercept",) + HARMONIC_COLUMNS + WEATHER_MEASURES + ("space_count",)

# Five training years and the next as the test year.
TRAIN_FIRST_YEAR = 2018
TRAIN_LAST_YEAR = 2022
TEST_YEAR = 2023

# Years of history a station file set is expected to cover.
HISTORY_FIRST_YEAR = 2018
HISTORY_LAST_YEAR = 2023

# Availability bands of the forecast chart.
BAND_LOW = 1.0 / 3.0
BAND_HIGH = 2.0 / 3.0
