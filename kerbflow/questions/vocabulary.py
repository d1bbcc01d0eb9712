"""Supported question phrases and their mappings to SQL over the fact table.

To support a new phrase, add a term. Patterns match whole words and are case-insensitive.
If two patterns match at the same word, the earlier one takes precedence, so list longer ones first.
"""

from typing import NamedTuple

from kerbflow.functions.clock import DAY_NAMES

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
NUMBER_WORDS = "one two three four five six seven eight nine ten".split()
# Phrases that precede a pickup or dropoff place name.
PLACE_PREFIX_PATTERNS = {
    "pickup": "left|leaving|from|in|(?:start|starts|started|starting|began|picked up) (?:in|at)",
    "dropoff": "reached|reaching|to|(?:end|ends|ended|ending|arrived|dropped off) (?:in|at)",
}
# Token delimiters. Commas are preserved only between numbers in a list.
SEPARATORS = r"(?:[\s?!]|\.(?!\d)|,(?! \d)|(?<!\d),)++"


class Term(NamedTuple):
    """A phrase pattern with its role in a question, SQL fragment and explanation text.

    ``sql`` and ``words`` may reference capture groups, e.g. ``$1``. Filters on the same ``topic``
    are combined with OR ("in May and June"); filters on different topics are combined with AND
    unless "or" joins them. A ranking term's topic is the statistic it implies. For meter readings,
    ``recorded_for`` says which trips have the value: all ``metered`` trips or only ``card`` trips.
    """

    role: str
    pattern: str
    sql: str = ""
    words: str = ""
    topic: str = ""
    recorded_for: str = ""


def _measure_term(
    pattern: str, column: str, description: str, recorded_for: str = "metered"
) -> Term:
    return Term("measure", pattern, column, description, recorded_for=recorded_for)


def _threshold_filters(
    quantity_pattern: str, column: str, unit: str, recorded_for: str = "metered"
) -> list[Term]:
    """Build "over" and "under" filters. The pattern's only capture group must be the threshold."""
    comparisons = {
        ">": ("over", "above|more than|longer than"),
        "<": ("under", "less than|shorter than"),
    }
    return [
        Term(
            "filter",
            f"(?:{word}|{synonyms}) {quantity_pattern}",
            f"{column} {operator} $1",
            f"{word} $1 {unit}",
            f"{word} {column}",
            recorded_for,
        )
        for operator, (word, synonyms) in comparisons.items()
    ]


def _quoted_place_filter(side: str, preposition: str) -> Term:
    """Build a filter for a double-quoted borough or zone, allowing only SQL-safe characters."""
    place_columns = f"lower({side}_borough), lower({side}_zone)"
    pattern = rf'(?:{PLACE_PREFIX_PATTERNS[side]}) "([\p{{L}}\d /-]+)"'
    return Term(
        "filter",
        pattern,
        f"'$1' IN ({place_columns})",
        f'{preposition} "$1"',
        preposition,
    )


_DATE = r"(\d{4}-\d\d-\d\d)"
_IDS = r"locations? (\d{1,9}(?:, \d{1,9})*+)"
_PER = r"(?:per|by|for each|for every|each|every)"
_NUMBER = r"(\d{1,6}(?:\.\d{1,2})?)"
_TRIPS = r"(?:rides?|trips?|journeys?|pickups)"
_PAID = r"(?:paid (?:by|in|with) )?"
_BASE = r"(?:dispatch(?:ing)? )?base(?: number)?"
_MISSING = r"(?:no|without|lack|lacks|lacking|missing|unknown|null)(?: an?| any)?"

_FILTERS = [
    Term(
        "filter",
        rf"(?:from|between) {_DATE} (?:to|and|until) {_DATE}",
        "pickup_date BETWEEN DATE '$1' AND DATE '$2'",
        "from $1 to $2",
        "dates",
    ),
    Term("filter", rf"on {_DATE}", "pickup_date = DATE '$1'", "on $1", "dates"),
    Term("filter", r"(?:in )?(20\d\d)", "pickup_year = $1", "in $1", "year"),
    *(
        Term("filter", name.lower(), f"pickup_month = {month}", f"in {name}", "month")
        for month, name in enumerate(MONTH_NAMES, start=1)
    ),
    *(
        Term(
            "filter",
            f"{name.lower()}s",
            f"pickup_dayname = '{name}'",
            f"on {name}s",
            "day",
        )
        for name in DAY_NAMES
    ),
    Term("filter", r"(weekday|weekend)s?", "day_type = '$1'", "on $1s", "day"),
    Term(
        "filter",
        r"at (1?\d|2[0-3]) o'clock",
        "pickup_hour = $1",
        "at $1 o'clock",
        "hour",
    ),
    Term(
        "filter",
        rf"(?:left|from) {_IDS}",
        "pu_location_id IN ($1)",
        "from location $1",
        "from",
    ),
    Term(
        "filter",
        rf"(?:reached|to) {_IDS}",
        "do_location_id IN ($1)",
        "to location $1",
        "to",
    ),
    _quoted_place_filter("pickup", "from"),
    _quoted_place_filter("dropoff", "to"),
    *(
        Term(
            "filter",
            rf"{_MISSING} {side_pattern} (zone|borough)",
            f"{side}_$1 IS NULL",
            f"without a {side} $1",
            f"no {side}_$1",
        )
        for side, side_pattern in (("pickup", "pick-?up"), ("dropoff", "drop-?off"))
    ),
    *_threshold_filters(rf"{_NUMBER} miles?", "trip_distance", "miles"),
    *_threshold_filters(rf"{_NUMBER} dollars?", "total_amount", "dollars in total"),
    *_threshold_filters(
        rf"{_NUMBER} minutes?", "trip_duration_min", "minutes", recorded_for=""
    ),
    Term(
        "filter",
        r"with (\d) passengers?",
        "passenger_count = $1",
        "for $1",
        "party",
        "metered",
    ),
    Term(
        "filter",
        r"tipped|with a tip",
        "nanvl(tip_amount, 0) > 0",
        "with a tip",
        "tip",
        "card",
    ),
    Term(
        "filter",
        r"(yellow|green)(?: cabs?| taxis?)?",
        "trip_type = '$1'",
        "in $1 taxis",
        "feed",
    ),
    Term(
        "filter",
        r"fhv|for-hire|hired cars?",
        "trip_type = 'fhv'",
        "in for-hire cars",
        "feed",
    ),
    Term(
        "filter", f"{_PAID}card", "payment_type = 1", "paid by card", "paid", "metered"
    ),
    Term(
        "filter", f"{_PAID}cash", "payment_type = 2", "paid in cash", "paid", "metered"
    ),
]

# "per X" adds a grouping key; rankings are then computed within each X.
_GROUP_BY_TERMS = [
    Term(
        "split",
        rf"{_PER} hour(?: of (?:the )?(?:day|clock))?|hourly",
        "pickup_hour",
        "hour",
    ),
    Term(
        "split",
        rf"{_PER} (?:weekday|day of (?:the )?week)",
        "pickup_dayname",
        "day of the week",
    ),
    Term("split", rf"{_PER} day type", "day_type", "day type"),
    Term("split", rf"{_PER} (?:date|day)|daily", "pickup_date", "date"),
    Term("split", rf"{_PER} month|monthly", "pickup_month", "month"),
    Term("split", rf"{_PER} (?:service|trip type)", "trip_type", "service"),
    Term(
        "split",
        r"for each of(?= yellow| green| fhv| for-hire|\z)",
        "trip_type",
        "service",
    ),
    Term(
        "split",
        rf"{_PER} payment (?:type|method)",
        "payment_type",
        "payment type",
        recorded_for="metered",
    ),
    Term("split", rf"{_PER} vendor", "vendor_id", "vendor", recorded_for="metered"),
    Term("split", rf"{_PER} {_BASE}", "dispatching_base_num", "dispatch base"),
    Term(
        "split",
        rf"{_PER} drop-?off (zone|borough)(?! pair)",
        "dropoff_$1",
        "dropoff $1",
    ),
    Term(
        "split",
        rf"{_PER} (?:pick-?up )?(zone|borough)(?! pair)",
        "pickup_$1",
        "pickup $1",
    ),
]

# Dimensions that a question ranks or lists, e.g. "the busiest hours", "which borough".
_SUBJECTS = [
    Term(
        "subject", r"borough pairs?", "pickup_borough, dropoff_borough", "borough pair"
    ),
    Term(
        "subject",
        r"(?:pickup-to-dropoff )?routes?",
        "pickup_zone, dropoff_zone",
        "route",
    ),
    Term("subject", r"drop-?off (zone|borough)s?", "dropoff_$1", "dropoff $1"),
    Term("subject", r"destinations?", "dropoff_zone", "dropoff zone"),
    Term("subject", r"(?:pick-?up )?(zone|borough)s?", "pickup_$1", "pickup $1"),
    Term("subject", r"hours?(?: of (?:the )?day)?", "pickup_hour", "hour"),
    Term("subject", r"days? of (?:the )?week", "pickup_dayname", "day of the week"),
    Term("subject", r"days?|dates?", "pickup_date", "date"),
    Term("subject", r"months?", "pickup_month", "month"),
    Term("subject", r"services?|trip types?", "trip_type", "service"),
    Term("subject", rf"{_BASE}s?", "dispatching_base_num", "dispatch base"),
]

STATISTICS = {
    "mean": "AVG(?)",
    # Approximate, because Spark's exact median holds all of a group's values in one task.
    "median": "APPROX_PERCENTILE(?, 0.5)",
    "maximum": "MAX(?)",
    "minimum": "MIN(?)",
    "total": "SUM(?)",
}
_STATISTIC_WORDS = {
    "mean": "mean|average|avg",
    "median": "median|typical",
    "maximum": "maximum|max",
    "minimum": "minimum|min",
    "total": "total|sum",
}

_MEASURES = [
    _measure_term(r"tip (?:rate|percentage)s?", "tip_rate", "tip rate", "card"),
    _measure_term(r"tip amounts?|tips?", "tip_amount", "tip", "card"),
    _measure_term(r"fare amounts?|fares?", "fare_amount", "fare"),
    _measure_term(r"bills?|billed amounts?", "total_amount", "bill"),
    _measure_term(r"tolls?", "tolls_amount", "toll"),
    _measure_term(r"congestion fees?", "cbd_congestion_fee", "congestion fee"),
    _measure_term(r"airport fees?", "airport_fee", "airport fee"),
    _measure_term(r"distances?|miles", "trip_distance", "distance in miles"),
    _measure_term(
        r"party sizes?|passenger counts?|passengers?",
        "passenger_count",
        "passenger count",
    ),
    _measure_term(
        r"durations?", "trip_duration_min", "duration in minutes", recorded_for=""
    ),
    *(
        Term("statistic", pattern, words=name)
        for name, pattern in _STATISTIC_WORDS.items()
    ),
]

# Metrics that are not a simple aggregate of one column. In a share, ``?`` stands for the predicate.
_METRIC_TERMS = [
    Term(
        "rate",
        rf"(?:mean|average) (?:(?:number of )?{_TRIPS} (?:per|a|each) day|daily {_TRIPS})"
        rf"|{_TRIPS} (?:are there )?(?:per|a) day on average",
        "TRY_DIVIDE(COUNT(*), COUNT(DISTINCT pickup_date))",
        "trips_per_day",
    ),
    Term("share", r"share|fraction|proportion", "AVG(IF(?, 1, 0))", "share"),
    Term("share", r"percentage|percent", "100 * AVG(IF(?, 1, 0))", "percentage"),
]

_QUERY_TYPE_TERMS = [
    Term("listing", r"some|examples?|sample"),
    Term("rank", r"top|leading|busiest|most (?:travell?ed|common|popular)", "DESC"),
    Term("rank", r"quietest|least (?:travell?ed|common|popular)", "ASC"),
    Term("rank", r"highest|largest|biggest|greatest", "DESC", topic="maximum"),
    Term("rank", r"lowest|smallest", "ASC", topic="minimum"),
    Term("rank", r"most", "DESC", topic="total"),
    Term("rank", r"fewest|least", "ASC", topic="total"),
    Term("limit", r"#?([1-9]\d*)", "$1"),
    Term("trips", rf"{_TRIPS}|volume|demand"),
    Term("counting", r"how many|counts?|number"),
    Term(
        "change",
        r"remove|delete|drop|wipe|erase|insert|update|create|alter|merge|truncate",
    ),
    Term("or", "or"),
    Term("and", "and"),
    Term("verb", "is|are|was|were|has|have|had"),
]

_FILLER = Term(
    "filler",
    "the|a|an|of|in|on|for|by|per|with|that|please|show|tell|me|list|give|name|i|need|want|all"
    "|what|what's|which|where|how|do|does|did|there|change|begin|ridden|go|goes|went|either"
    "|carries|carried|made|taken|take|took|across|during|find|calculate|overall",
)

TERMS = (
    *_METRIC_TERMS,
    *_GROUP_BY_TERMS,
    *_FILTERS,
    *_SUBJECTS,
    *_MEASURES,
    *_QUERY_TYPE_TERMS,
    _FILLER,
)
