"""Jobs that build, refresh, repair and publish the materialized long table."""
