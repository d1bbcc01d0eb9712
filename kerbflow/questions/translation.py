"""Translate natural-language questions to read-only SQL using a vocabulary, not a language model.

A question is tokenized into phrases from :mod:`kerbflow.questions.vocabulary`, which fill the slots
of a SQL template. Business rules are built in: meter readings use metered trips, tips use card
payments, location rankings exclude unknown locations, and "top N per X" ranks within each X.

A question is declined if it contains an unknown word, or if its statistic or the scope of an "or"
is ambiguous. Guessing could answer a different question from the one asked.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.labels import first_matching_label
from kerbflow.operators.costly import with_pushdown_barrier, repartition_across_cores
from kerbflow.operators.joins import join_lookup
from kerbflow.questions.adhoc import LISTING_ROWS
from kerbflow.questions.places import place_terms
from kerbflow.questions.vocabulary import (
    NUMBER_WORDS,
    SEPARATORS,
    STATISTICS,
    TERMS,
    Term,
)
from kerbflow.schema import FACT_TABLE, METERED, PAYMENT_CODES
from kerbflow.sources.scratch import materialize

RANK_COLUMN = "rn"

_UNKNOWN = Term("unknown", r"\S+")
_ROLES = tuple(dict.fromkeys(term.role for term in (*TERMS, _UNKNOWN)))
# Matches the role sequence of "how many days have trips", as distinct from "trip counts by day".
_SUBJECT_COUNT_PATTERN = "(?<!trips )counting(?: filler| verb| and| filter)* subject"
_FILTER_OR_PATTERN = (
    "filter(?: filler| verb| trips)* or(?=(?: filler| verb| trips)* filter)"
)
# Matches a trip count combined with a measure ("total trips and mean fare"), which is unsupported.
_EXTRA_COUNT_PATTERN = (
    "counting(?: filler| filter)* trips"
    "|trips(?: counting)? and(?: filler)* (?:statistic|measure|rank)"
    "|measure and(?: filler| statistic)* trips(?! measure)"
)
# Measures for which "how many" means a sum.
_COUNTABLE_COLUMNS = ("passenger_count", "trip_distance")
# When grouping by one of these keys, trips with a null key are excluded.
_NULLABLE_KEY_PATTERN = "zone|borough|base"
_IS_METERED = "trip_type IN ({})".format(
    ", ".join(f"'{feed.name}'" for feed in METERED)
)
_IS_CARD = f"payment_type = {PAYMENT_CODES['card']}"


def translate(
    questions_df: DataFrame, column: str = "question", zones: DataFrame | None = None
) -> DataFrame:
    """Add ``sql``, a one-line ``explanation`` and ``declined``. Declined questions get empty SQL.

    Place names in ``zones`` are recognised without quotes.
    """
    decline_reason = F.col("_refusal")
    translation = with_pushdown_barrier(
        sql=F.when(decline_reason.isNull(), _build_statement()).otherwise(""),
        explanation=F.coalesce(decline_reason, _build_explanation()),
        declined=decline_reason.isNotNull(),
    )
    places = place_terms(questions_df, column, zones) if zones is not None else []
    return (
        _parse_questions(questions_df, column, [*places, *TERMS])
        .withColumn("_conditions", _conditions())
        .withColumns({"_source": _build_from_where(), "_figures": _build_metrics()})
        .select(*questions_df.columns, translation)
    )


def classify(questions_df: DataFrame, column: str = "question") -> DataFrame:
    """Add ``question_kind``, which identifies the business rule a correct answer must follow."""
    conditions_by_kind = {
        "change": _has_role("change"),
        "not_understood": F.col("_refusal").isNotNull(),
        "listing": _has_role("listing"),
        "tips": _requires_card(),
        "meter_reading": _requires_metered(),
        "ranking": _has_role("subject")
        | _join_term_fields("split", "sql", " ").rlike(_NULLABLE_KEY_PATTERN),
        "duration": _has_role("measure"),
    }
    kind = with_pushdown_barrier(
        question_kind=first_matching_label(conditions_by_kind, "count")
    )
    return _parse_questions(questions_df, column, TERMS).select(
        *questions_df.columns, kind
    )


def translate_log(log_df: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Return one row per logged request, with its question and translation.

    Questions repeat frequently, so they are deduplicated before translation.
    """
    requests_df = log_df.select("request_id", "question")
    translations_df = materialize(
        translate(
            repartition_across_cores(requests_df.select("question").distinct()),
            zones=zones,
        )
    )
    joined_df = join_lookup(requests_df.distinct(), translations_df, ["question"])
    return joined_df.select("request_id", *translations_df.columns)


def translate_one(
    spark: SparkSession, question: str, zones: DataFrame | None = None
) -> Row:
    """Translate a single question into a row with ``sql``, ``explanation`` and ``declined``."""
    question_df = spark.range(1, numPartitions=1).select(
        F.lit(question).alias("question")
    )
    return translate(question_df, zones=zones).first()


def _parse_questions(
    questions_df: DataFrame, column: str, terms: Sequence[Term]
) -> DataFrame:
    """Add the parsed terms, an array column of terms per role, and the decline reason, if any."""
    matched_terms = F.transform("_phrases", lambda phrase: _match_term(phrase, terms))
    return (
        questions_df.withColumn("_phrases", _tokenize(F.col(column), terms))
        .withColumn("_terms", F.zip_with("_phrases", matched_terms, _expand_term))
        .withColumns(
            {f"_{role}": _terms_with_role(F.col("_terms"), role) for role in _ROLES}
        )
        .withColumn("_links", _or_connectors())
        .withColumn("_refusal", _decline_reason())
    )


def _tokenize(question: Column, terms: Sequence[Term]) -> Column:
    """Split the question into an array of known phrases and individual unknown words."""
    text = F.regexp_replace(question, f"(?U){SEPARATORS}", " ")
    for number, word in enumerate(NUMBER_WORDS, start=1):
        text = F.regexp_replace(
            text, rf"(?:^(?i:{word})|(?<= ){word})(?= \S)", str(number)
        )
    # Treat a number after "top" as a limit, even if it looks like a year.
    text = F.regexp_replace(text, r"(?i)\btop (?=\d)", "top #")
    vocab_pattern = "|".join(f"(?:{term.pattern})" for term in terms)
    phrases = F.regexp_extract_all(
        text, F.lit(rf"(?iu)(?=\S)(?:(?:{vocab_pattern})(?!\S)|\S+)"), 0
    )
    return F.coalesce(phrases, F.array())


def _match_term(phrase: Column, terms: Sequence[Term]) -> Column:
    """Return the first term that matches the entire phrase, as a struct."""
    anchored_terms = [
        term._replace(pattern=rf"(?iu)\A(?:{term.pattern})\z")
        for term in (*terms, _UNKNOWN)
    ]
    fields = ", ".join(f"{name}: string" for name in Term._fields)
    terms_json = json.dumps([term._asdict() for term in anchored_terms])
    matches = (
        F.when(phrase.rlike(term.pattern), index)
        for index, term in enumerate(anchored_terms)
    )
    return F.get(
        F.from_json(F.lit(terms_json), f"array<struct<{fields}>>"), F.coalesce(*matches)
    )


def _expand_term(phrase: Column, term: Column) -> Column:
    """Substitute the phrase's capture groups into the term's ``sql``, ``words`` and ``topic``."""
    expanded_term = term
    for field in ("sql", "words", "topic"):
        substituted = F.regexp_replace(F.lower(phrase), term["pattern"], term[field])
        value = F.when(term[field].contains("$"), substituted).otherwise(term[field])
        expanded_term = expanded_term.withField(field, value)
    return expanded_term


def _terms_with_role(terms: Column, role: str) -> Column:
    return F.array_distinct(F.filter(terms, lambda term: term["role"] == role))


def _role_sequence() -> Column:
    """Return the phrases' roles, in order, as a space-separated string for regex matching."""
    return F.array_join("_terms.role", " ")


def _role_count(role: str) -> Column:
    return F.size(f"_{role}")


def _has_role(role: str) -> Column:
    return _role_count(role) > 0


def _first_term_field(role: str, field: str) -> Column:
    return F.get(f"_{role}", 0)[field]


def _join_term_fields(role: str, field: str, separator: str) -> Column:
    """Concatenate ``field`` across all terms with ``role``, or return null if there are none."""
    return F.when(_has_role(role), F.array_join(F.col(f"_{role}")[field], separator))


def _concat_or_null(*parts: Column | str) -> Column:
    """Concatenate the parts, returning null if any is null so that the fragment can be omitted."""
    return F.concat(*map(F.lit, parts))


def _join_non_null(*parts: Column | str, separator: str = " ") -> Column:
    return F.nullif(F.concat_ws(separator, *map(F.lit, parts)), F.lit(""))


def _or_connectors() -> Column:
    """Return a flag per "or" between filters on different topics: true if their columns differ."""
    terms = F.filter("_terms", lambda term: term["role"].isin("filter", "or"))

    def is_cross_column_or(term: Column, index: Column) -> Column:
        left, right = (F.get(terms, index + offset)["topic"] for offset in (-1, 1))
        columns_differ = F.substring_index(left, " ", -1) != F.substring_index(
            right, " ", -1
        )
        return F.when((term["role"] == "or") & (left != right), columns_differ)

    return F.array_compact(F.transform(terms, is_cross_column_or))


def _has_cross_column_or() -> Column:
    return F.array_contains("_links", True)


def _decline_reason() -> Column:
    filter_sql = _join_term_fields("filter", "sql", " ")
    dates = F.regexp_extract_all(filter_sql, F.lit(r"DATE '(.*?)'"))
    is_subject_count = _role_sequence().rlike(_SUBJECT_COUNT_PATTERN)
    is_unrecorded = (_requires_metered() & filter_sql.contains("'fhv'")) | (
        _requires_card()
        & filter_sql.contains(f"payment_type = {PAYMENT_CODES['cash']}")
    )
    is_metered_by_base = _requires_metered() & F.array_contains(
        "_terms.sql", "dispatching_base_num"
    )
    return first_matching_label(
        {
            "Only questions that read the trips can be answered.": _has_role("change"),
            "The question uses words that match nothing in the trip table.": _has_role(
                "unknown"
            ),
            "The question asks for no figure about trips.": ~(
                _has_role("trips")
                | _has_role("measure")
                | _has_role("subject")
                | _has_role("rate")
            ),
            "The question names a date that does not exist.": F.exists(
                dates, lambda date_str: date_str.try_cast("date").isNull()
            ),
            "That figure is not recorded for those trips.": is_unrecorded
            | is_metered_by_base,
            "Only trips can be counted.": is_subject_count & ~_has_role("rank"),
            "The question can be read in more than one way.": (
                _is_metric_ambiguous() | _is_ranking_ambiguous() | _is_or_ambiguous()
            ),
        }
    )


def _is_metric_ambiguous() -> Column:
    measure_count = _role_count("measure")
    statistic_count = _role_count("statistic")
    metric_type_count = sum(
        _has_role(role).cast("int") for role in ("measure", "rate", "share", "listing")
    )
    is_sum = (statistic_count == 1) & _first_term_field(
        "statistic", "words"
    ).eqNullSafe("total")
    topic_count = F.size(F.array_distinct("_filter.topic"))
    is_share_unambiguous = _role_sequence().rlike("share.* verb.* filter") | (
        topic_count == 1
    )
    is_paired = (measure_count == statistic_count) & ~_role_sequence().rlike(
        "statistic(?: and| filler)* statistic"
    )
    return (
        (metric_type_count > 1)
        | (_has_role("listing") & (_has_role("subject") | _has_role("split")))
        | (_has_role("statistic") & ~is_sum & ~_has_role("measure"))
        | (_has_role("measure") & (F.size(_statistics()) == 0))
        | (_has_role("measure") & _role_sequence().rlike(_EXTRA_COUNT_PATTERN))
        | ((measure_count > 1) & (statistic_count > 1) & ~is_paired)
        | (_has_role("share") & ~is_share_unambiguous)
    )


def _is_ranking_ambiguous() -> Column:
    has_repeated_role = (
        F.greatest(*map(_role_count, ("measure", "statistic", "subject", "limit"))) > 1
    )
    lacks_group_key = ~_has_role("subject") & ~_has_role("split")
    return (
        _is_ranking()
        & (has_repeated_role | lacks_group_key | (_role_count("rank") > 1))
    ) | (
        _has_role("limit")
        & (~_is_ranking() | _first_term_field("limit", "sql").try_cast("int").isNull())
    )


def _is_or_ambiguous() -> Column:
    """Check whether an "or" has a non-filter operand or its scope could include more filters."""
    roles = _role_sequence()
    or_count = F.regexp_count(roles, F.lit(r"\bor\b"))
    joins_all_filters = or_count + 1 == _role_count("filter")
    # Two bounds on one column are unambiguous, e.g. "yellow trips under 1 mile or over 20 miles".
    joins_two_bounds = (
        (F.size("_links") == 1)
        & ~_has_cross_column_or()
        & (
            F.size(F.array_distinct("_filter.topic")) + or_count - 1
            == _role_count("filter")
        )
    )
    return (or_count != F.regexp_count(roles, F.lit(_FILTER_OR_PATTERN))) | (
        (F.size("_links") > 0) & ~joins_all_filters & ~joins_two_bounds
    )


def _is_ranking() -> Column:
    """Check whether a ranking is requested. "The highest fare per month" is only an aggregate."""
    is_min_or_max = F.forall(
        "_rank", lambda term: term["topic"].isin("maximum", "minimum")
    )
    return _has_role("rank") & (
        _has_role("subject")
        | _has_role("statistic")
        | ~_has_role("measure")
        | ~is_min_or_max
    )


def _statistics() -> Column:
    """Return the names of the explicitly requested statistics, falling back to implied ones."""
    all_countable = F.forall(
        "_measure.sql", lambda measure: measure.isin(*_COUNTABLE_COLUMNS)
    )
    return (
        F.when(_has_role("statistic"), F.col("_statistic.words"))
        .when(~_has_role("counting"), F.array_remove("_rank.topic", ""))
        # "The highest number of passengers" implies a sum only when there is a subject to rank.
        .when(
            all_countable & (~_has_role("rank") | _has_role("subject")),
            F.lit(["total"]),
        )
        .otherwise(F.array())
    )


def _requires_trip_subset(subset: str) -> Column:
    """Check whether any term requires ``subset``, ignoring filters if an "or" spans columns."""
    return F.exists(
        "_terms",
        lambda term: (term["recorded_for"] == subset)
        & ((term["role"] != "filter") | ~_has_cross_column_or()),
    )


def _requires_metered() -> Column:
    return _requires_trip_subset("metered") | _requires_card()


def _requires_card() -> Column:
    return _requires_trip_subset("card")


def _conditions() -> Column:
    """Return the filters in order, giving those joined by "or" the same ``topic``.

    In "what share of X is Y", Y's filters are flagged as ``measured`` and define the numerator,
    while X's filters select the trips in the denominator.
    """
    roles = F.col("_terms.role")

    def to_condition(term: Column, index: Column) -> Column:
        preceding_roles = F.array_join(F.slice(roles, 1, index), " ")
        has_single_topic = F.size(F.array_distinct("_filter.topic")) == 1
        return F.struct(
            term["sql"].alias("sql"),
            term["topic"].alias("topic"),
            preceding_roles.rlike(r"\bor(?: filler| verb| trips)*\z").alias(
                "follows_or"
            ),
            (
                _has_role("share")
                & (has_single_topic | preceding_roles.rlike("share.* verb"))
            ).alias("measured"),
            (term["role"] == "filter").alias("is_filter"),
        )

    def append_condition(acc: Column, condition: Column) -> Column:
        topic = F.when(
            condition["follows_or"], F.try_element_at(acc, F.lit(-1))["topic"]
        )
        return F.array_append(
            acc, condition.withField("topic", F.coalesce(topic, condition["topic"]))
        )

    filters = F.filter(
        F.transform("_terms", to_condition), lambda condition: condition["is_filter"]
    )
    fields = "sql string, topic string, follows_or boolean, measured boolean, is_filter boolean"
    return F.aggregate(
        filters, F.array().cast(f"array<struct<{fields}>>"), append_condition
    )


def _build_predicates(measured: bool) -> Column:
    """Build one SQL predicate per topic from the `_conditions` with the given ``measured`` flag."""
    filters = F.filter(
        "_conditions", lambda condition: condition["measured"] == measured
    )

    def build_topic_predicate(topic: Column) -> Column:
        predicates = F.array_distinct(
            F.filter(filters, lambda condition: condition["topic"] == topic)["sql"]
        )
        or_predicate = _concat_or_null("(", F.array_join(predicates, " OR "), ")")
        return F.when(F.size(predicates) > 1, or_predicate).otherwise(predicates[0])

    return F.transform(F.array_distinct(filters["topic"]), build_topic_predicate)


def _build_from_where() -> Column:
    """Build the FROM and WHERE clauses from the question's filters, then the business rules."""
    nullable_keys = F.filter("_split.sql", lambda key: key.rlike(_NULLABLE_KEY_PATTERN))
    required_keys = _join_non_null(nullable_keys, F.col("_subject.sql"), separator=", ")
    conditions = _join_non_null(
        _build_predicates(measured=False),
        F.when(_requires_metered(), _IS_METERED),
        F.when(_requires_card(), _IS_CARD),
        _concat_or_null(
            F.replace(required_keys, F.lit(", "), F.lit(" IS NOT NULL AND ")),
            " IS NOT NULL",
        ),
        separator=" AND ",
    )
    return _join_non_null(f"FROM {FACT_TABLE}", _concat_or_null("WHERE ", conditions))


def _build_metrics() -> Column:
    """Build the ``sql``, column ``name`` and ``words`` of each metric, in the order requested."""

    def build_metric(
        sql: Column | str, name: Column | str, description: Column | str
    ) -> Column:
        return F.named_struct(
            *map(F.lit, ("sql", sql, "name", name, "words", description))
        )

    def build_aggregate(measure: Column, statistic: Column) -> Column:
        # zip_with pads with nulls, so reuse a single statistic or measure for every pair.
        measure = F.coalesce(measure, F.get("_measure", 0))
        statistic = F.coalesce(statistic, F.get(_statistics(), 0))
        sql_template = F.from_json(
            F.lit(json.dumps(STATISTICS)), "map<string, string>"
        )[statistic]
        return build_metric(
            F.replace(sql_template, F.lit("?"), measure["sql"]),
            _concat_or_null(statistic, "_", measure["sql"]),
            _concat_or_null(statistic, " ", measure["words"]),
        )

    condition = F.array_join(_build_predicates(measured=True), " AND ")
    share_sql = F.replace(_first_term_field("share", "sql"), F.lit("?"), condition)
    share_name = _first_term_field("share", "words")
    rate_metric = build_metric(
        _first_term_field("rate", "sql"),
        _first_term_field("rate", "words"),
        "mean daily number",
    )
    return (
        F.when(
            _has_role("measure"), F.zip_with("_measure", _statistics(), build_aggregate)
        )
        .when(
            _has_role("share"), F.array(build_metric(share_sql, share_name, share_name))
        )
        .when(_has_role("rate"), F.array(rate_metric))
        .otherwise(F.array(build_metric("COUNT(*)", "trips", "number")))
    )


def _limit() -> Column:
    """Return the explicit limit, 1 for a singular ranking ("the busiest zone"), or else null."""
    subject = F.get(
        "_phrases", (F.array_position("_terms.role", "subject") - 1).cast("int")
    )
    is_singular = _is_ranking() & ~subject.rlike(r"(?i)s\b")
    return F.coalesce(_first_term_field("limit", "sql"), F.when(is_singular, "1"))


def _build_statement() -> Column:
    from_where = F.col("_source")
    limit = _limit()
    partition_keys = _join_term_fields("split", "sql", ", ")
    group_keys = _join_non_null(
        partition_keys, _join_term_fields("subject", "sql", ", "), separator=", "
    )
    metrics = F.transform(
        "_figures",
        lambda metric: _concat_or_null(metric["sql"], " AS ", metric["name"]),
    )
    select_list = _join_non_null(group_keys, metrics, separator=", ")
    aggregate_sql = _join_non_null(
        "SELECT", select_list, from_where, _concat_or_null("GROUP BY ", group_keys)
    )
    rank_order = _concat_or_null(
        _first_term_field("figures", "name"),
        " ",
        _first_term_field("rank", "sql"),
        " NULLS LAST",
    )
    order_by = _concat_or_null(
        "ORDER BY ",
        _join_non_null(F.when(_is_ranking(), rank_order), group_keys, separator=", "),
    )
    top_n_per_group_sql = _concat_or_null(
        *(
            "SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ",
            partition_keys,
            " ",
            order_by,
        ),
        *(
            f") AS {RANK_COLUMN} FROM (",
            aggregate_sql,
            f")) WHERE {RANK_COLUMN} <= ",
            limit,
        ),
        *(" ORDER BY ", partition_keys, f", {RANK_COLUMN}"),
    )
    return F.coalesce(
        F.when(
            _has_role("listing"),
            _join_non_null("SELECT *", from_where, f"LIMIT {LISTING_ROWS}"),
        ),
        F.when(_has_role("subject"), top_n_per_group_sql),
        _join_non_null(aggregate_sql, order_by, _concat_or_null("LIMIT ", limit)),
    )


def _build_explanation() -> Column:
    trips_label = first_matching_label(
        {"card trips": _requires_card(), "metered trips": _requires_metered()}, "trips"
    )
    metrics_text = _concat_or_null(
        "Gives the ", F.array_join("_figures.words", " and "), " of ", trips_label
    )
    filters = F.transform(
        F.filter("_terms", lambda term: term["role"].isin("filter", "or")),
        lambda term: F.when(term["role"] == "or", "or").otherwise(term["words"]),
    )
    summary = _join_non_null(
        F.when(_has_role("listing"), f"Lists up to {LISTING_ROWS} trips").otherwise(
            metrics_text
        ),
        F.replace(
            _join_non_null(filters, separator=", "), F.lit(", or, "), F.lit(" or ")
        ),
        _concat_or_null("per ", _join_term_fields("subject", "words", " and ")),
        _concat_or_null("for each ", _join_term_fields("split", "words", " and ")),
    )
    direction = F.when(_first_term_field("rank", "sql") == "ASC", "lowest").otherwise(
        "highest"
    )
    ranking_text = F.coalesce(
        _concat_or_null("keeping the ", _limit(), " ", direction),
        _concat_or_null(direction, " first"),
    )
    return _concat_or_null(
        _join_non_null(summary, F.when(_is_ranking(), ranking_text), separator=", "),
        ".",
    )
