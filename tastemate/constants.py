"""Constants for the rating model and its standard reports."""

# The rating scale. 0 marks an unrated movie or a withdrawn rating.
MIN_RATING = 1.0
MAX_RATING = 5.0
UNRATED = 0.0
HIGH_RATING = 4.0

# A deviation above this quantile of all deviations counts as a like.
LIKE_QUANTILE = 0.6

# Neighbours only affect a prediction if the sum of their absolute similarities exceeds this threshold.
MIN_TOTAL_SIMILARITY = 0.0001

# A rating whose deviation is within this tolerance is treated as equal to the user's mean.
NEUTRAL_DEVIATION = 0.00001

# Compare scores at this many decimal places so that floating-point summation order cannot change a ranking.
DECIMALS = 9

# Default baseline mean absolute error (MAE) that a predictor must beat.
BASELINE_MAE = 0.7669

# A stored similarity is two 4-byte ids and an 8-byte value; capacity planning assumes 8 GiB.
BYTES_PER_SIMILARITY = 16
MEMORY_BUDGET_BYTES = 8589934592

# Default neighbourhood sizes and recommendation list length.
DEFAULT_K = 30
WIDE_K = 200
SWEEP_KS = (10, 30, 50, 100, 200, 400, 800, 943)
COLD_START_KS = (30, 300)
DEFAULT_TOP_N = 5

# Maximum number of movies that a new user is asked to rate.
STARTER_PROFILE_SIZE = 50
