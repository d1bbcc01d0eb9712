"""Build vocabulary terms from borough and zone names so questions can use them unquoted."""

import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.questions.vocabulary import PLACE_PREFIX_PATTERNS, SEPARATORS, Term


def place_terms(questions: DataFrame, column: str, zones: DataFrame) -> list[Term]:
    """Build "from NAME" and "to NAME" filter terms for each place mentioned in the questions.

    A name that is both a borough and a zone resolves to the borough. Matching is case-insensitive
    unless the lookup has several case variants and a question matches one exactly. Longer names
    come first.
    """
    places = defaultdict(dict)
    for level in ("Zone", "Borough"):
        for (name,) in zones.select(level).dropna().distinct().collect():
            places[_normalize_name(name).lower()].setdefault(level.lower(), []).append(
                name
            )
    names = sorted(filter(None, places), key=lambda name: (-len(name), name))
    if not names:
        return []
    pattern = f"(?<= )(?:{'|'.join(PLACE_PREFIX_PATTERNS.values())}) ({'|'.join(map(_escape_regex, names))})(?= )"
    text = F.regexp_replace(
        F.format_string(" %s ", F.lower(column)), f"(?U){SEPARATORS}", " "
    )
    matches = questions.select(
        F.explode(F.regexp_extract_all(text, F.lit(pattern)))
    ).distinct()
    mentioned = {name for (name,) in matches.collect()}

    terms = []
    for place_key in (name for name in names if name in mentioned):
        level, raw_names = min(places[place_key].items())
        case_variants = defaultdict(list)
        for raw_name in sorted(raw_names):
            case_variants[_normalize_name(raw_name)].append(raw_name)
        for variant, variant_names in (
            case_variants.items() if len(case_variants) > 1 else ()
        ):
            terms += _place_filters(
                f"(?-i:{_escape_regex(variant)})", level, variant_names
            )
        terms += _place_filters(_escape_regex(place_key), level, sorted(raw_names))
    return terms


def _place_filters(pattern: str, level: str, names: list[str]) -> list[Term]:
    quoted_names = ", ".join(
        "'" + re.sub(r"['\\]", r"\\\g<0>", name) + "'" for name in names
    )
    return [
        Term(
            "filter",
            f"(?:{PLACE_PREFIX_PATTERNS[side]}) {pattern}",
            _escape_replacement(f"{side}_{level} IN ({quoted_names})"),
            _escape_replacement(
                f"{preposition} the {level} {_normalize_name(names[0])}"
            ),
            preposition,
        )
        for side, preposition in (("pickup", "from"), ("dropoff", "to"))
    ]


def _normalize_name(name: str) -> str:
    """Replace separators with spaces, matching how question text is normalized."""
    return re.sub(SEPARATORS.replace("++", "+"), " ", name).strip()


def _escape_regex(text: str) -> str:
    return re.sub(r"[^\w ]", lambda match: rf"\x{{{ord(match[0]):x}}}", text)


def _escape_replacement(template: str) -> str:
    """Escape a replacement template so ``$`` in a name is not read as a capture group reference."""
    return re.sub(r"[$\\]", r"\\\g<0>", template) if "$" in template else template
