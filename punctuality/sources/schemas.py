"""Declared schemas of the star's tables.

Only the columns listed here are required; sources may carry more, and the
drill-down passes fact columns through.
"""

from pyspark.sql import types as T

FACT = "timepoint_adherence"
DATES = "dim_date"
PATTERNS = "dim_pattern"
USERS = "dim_user"
ROUTES = "dim_route"
TABLES = (FACT, DATES, PATTERNS, USERS, ROUTES)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("DepartureId", T.LongType()),
        T.StructField("DateKey", T.LongType()),
        T.StructField("PatternKey", T.LongType()),
        T.StructField("RouteKey", T.LongType()),
        T.StructField("UserKey", T.LongType()),
        T.StructField("TripKey", T.LongType()),
        T.StructField("TimepointOrder", T.IntegerType()),
        T.StructField("ScheduledDepartTime", T.TimestampNTZType()),
        T.StructField("DepartTimeVarianceSecs", T.IntegerType()),
        T.StructField("ObservedDepartTime", T.TimestampNTZType()),
        T.StructField("CoordinateList", T.StringType()),
        T.StructField("TimepointGeom", T.StringType()),
        T.StructField("LoadedAt", T.TimestampNTZType()),
    ]
)

DATE_SCHEMA = T.StructType(
    [
        T.StructField("DateKey", T.LongType()),
        T.StructField("CalendarDate", T.DateType()),
        T.StructField("DayName", T.StringType()),
        T.StructField("ServiceType", T.StringType()),
    ]
)

PATTERN_SCHEMA = T.StructType(
    [
        T.StructField("PatternKey", T.LongType()),
        T.StructField("RouteKey", T.LongType()),
        T.StructField("PatternName", T.StringType()),
        T.StructField("Direction", T.StringType()),
        T.StructField("DeadheadInd", T.IntegerType()),
        T.StructField("TimepointCount", T.IntegerType()),
    ]
)

USER_SCHEMA = T.StructType(
    [
        T.StructField("UserKey", T.LongType()),
        T.StructField("UserReportLabel", T.StringType()),
        T.StructField("LogonID", T.StringType()),
        T.StructField("DepotName", T.StringType()),
        T.StructField("ActiveInd", T.IntegerType()),
    ]
)

ROUTE_SCHEMA = T.StructType(
    [
        T.StructField("RouteKey", T.LongType()),
        T.StructField("RouteFareboxID", T.IntegerType()),
        T.StructField("RouteName", T.StringType()),
        T.StructField("RouteType", T.StringType()),
        T.StructField("EffectiveFrom", T.DateType()),
        T.StructField("EffectiveTo", T.DateType()),
    ]
)

SCHEMAS = {
    FACT: FACT_SCHEMA,
    DATES: DATE_SCHEMA,
    PATTERNS: PATTERN_SCHEMA,
    USERS: USER_SCHEMA,
    ROUTES: ROUTE_SCHEMA,
}

# Columns that hold raw vehicle positions and the timepoint location; most
# reports never read them and extracts leave them out.
GEOMETRY_COLUMNS = ("CoordinateList", "TimepointGeom")
