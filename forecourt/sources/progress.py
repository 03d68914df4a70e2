"""Progress metadata keys that jobs sharing a target use to track whether its long table is stale."""

# Dates whose raw rows have been corrected since the long table was last refreshed.
STALE_DATES_KEY = "stale_dates"
# True if any date may be stale: a load replaced the long table's inputs, or it was built elsewhere.
ALL_STALE_KEY = "all_stale"
# Name of the chunked build that produced the current long table, if any.
BUILT_AS_KEY = "built_as"
# SQL definition of each published view, if the target has a catalogue.
VIEWS_KEY = "views"
