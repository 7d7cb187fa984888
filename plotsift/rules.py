"""Default settings for the screening."""

# Main zoning codes that allow housing. Not a contiguous range: 0106 to 0109 are non-residential.
RESIDENTIAL_CODES = ("0100", "0101", "0102", "0103", "0104", "0105", "0110")

# Fixed width of a stored zoning code, in characters.
CODE_WIDTH = 4

# Minimum area of a building plot (exclusive), in square metres.
MIN_AREA = 300

# Overlaps up to this area, in square metres, are treated as digitizing errors.
SLIVER_AREA = 0.01

# Spatial reference IDs: Belgian Lambert 72 for processing, unspecified for published results.
WORKING_SRID = 31370
OUTPUT_SRID = 0

# Account names are this prefix followed by "first.last".
USER_PREFIX = "ORG_"

# Supported run modes. Only ANALYZE_MODE writes data.
ANALYZE_MODE = "analyze"
INPUT_MODE = "input"
