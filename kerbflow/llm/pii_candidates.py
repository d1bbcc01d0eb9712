"""Column expressions that extract candidate PII spans and compute their labeler votes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40

# Gazetteers: common top-level domains, given names, street types and access key prefixes.
_TOP_LEVEL_DOMAINS = "com org net edu gov io info eu uk de fr es it nl ch at ca au br mx in jp cn ru".split()
_GIVEN_NAMES = """
Ahmed Alice Ali Ana Andrea Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Charles Chen
Claire Daniel David Elena Elizabeth Emily Emma Fatima Francisco François George Hans Helen Isabel
James Jane Javier Jean Jennifer John Jorge José Joseph Juan Julia Karen Karl Klaus Laura Linda Louis
Lucía Luis Manuel Maria María Marie Mark Martin Mary Michael Michel Miguel Mohammed Monika Nicolas
Olivia Pablo Patricia Paul Pedro Peter Philippe Pierre Priya Richard Robert Sabine Sarah Sophie
Stefan Susan Thomas Ursula Wei William Wolfgang Yuki
""".split()
_STREET_TYPES = "Street Avenue Road Boulevard Lane Drive".split()
_AMBIGUOUS_STREET_TYPES = "St Ave Rd Blvd Way Court Place".split()
_KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk_live_ sk- xoxb- xoxp-".split()
)
_PLACEHOLDERS = (
    "changeme example none null password redacted required secret xxxxxx".split()
)
# Keywords indicating that the number that follows is not a personal identifier.
_NON_PII_KEYWORDS = (
    "version release build isbn order invoice sku serial commit checksum".split()
)


def _any_of(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), compute_luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(F.length(digits).between(13, 19), passes_luhn).otherwise(False)


def _make_regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class PiiKind:
    """Candidate pattern and rules for the three labelers, for one kind of PII."""

    name: str
    # Uses possessive quantifiers and lookbehinds so that Java's regex engine runs in linear time
    # and does not overflow the stack on long runs of digits or letters.
    pattern: str
    # Regex labeler: votes positive for a well-formed value and negative otherwise.
    well_formed: Callable[[Column], Column]
    # Gazetteer labeler: patterns that trigger a positive and a negative vote, respectively.
    listed: str
    harmless: str
    # Context labeler: keywords that trigger a positive vote when they closely precede the value.
    cues: str
    # Whether a missing context keyword counts as a negative vote.
    needs_cue: bool = False
    # Whether well-formed values are always reported, regardless of the votes.
    certain: bool = False
    # Substring present in every match, used as a prefilter to skip the regex on most texts.
    needs: str = ""


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"
_SECRET_WORDS = "password|passwd|pwd|secret|token|api_?key|passwort|contraseña"

KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _make_regex_matcher("@"),
        listed=rf"(?i)\.{_any_of(_TOP_LEVEL_DOMAINS)}$",
        harmless=r"(?i)^no-?reply@|\.(?:png|jpe?g|gif|svg)$",
        cues="e-?mail|mailto|contact|write|courriel|correo",
        certain=True,
        needs="@",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _make_regex_matcher(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        listed=r"^[1-9][0-9]{1,2}\.",
        harmless=r"^(?:0|127|255)\.",
        cues="ip|address|host|server|client|login",
        certain=True,
    ),
    PiiKind(
        "card",
        # Shorter digit sequences can never pass validation.
        r"[0-9](?:[ -]?+[0-9]){12,}+",
        _is_card_number,
        listed=r"^(?:(?:4[0-9]|5[1-5]|6[05])(?:[ -]?[0-9]){14}|3[47](?:[ -]?[0-9]){13})$",
        harmless="^(?:97[89]|[01])",
        cues="card|visa|mastercard|amex|karte|carte|tarjeta",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        listed=r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
        harmless=r"^\+0",
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        certain=True,
        needs="+",
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w+.(-].)(?<![0-9)] .)[0-9]{1,4}+\)?+(?:[ ./-][0-9]{2,8}+){1,4}+(?![\w-])",
        _make_regex_matcher(
            r"^(?:\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}|\(?0(?:\D*[0-9]){8,11})$"
        ),
        listed=r"^\(?(?:[2-79][0-8][0-9]\b|0[1-9])",
        harmless=r"^\(?8(?:00|33|44|55|66|77|88)\b|^(?:19|20)[0-9]{2}\b",
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _make_regex_matcher("^(?!000)...-(?!00)..-(?!0000)"),
        listed="^[0-7]",
        harmless="^(?:666|9)",
        cues="ssn|social security|tax id",
        needs="-",
    ),
    PiiKind(
        "password",
        r"""[^\s"',;=:](?<=[=:].|[=:][ "'].|[=:] ["'].)[^\s"',;]{5,}+""",
        _make_regex_matcher(r"^(?=.*[0-9])(?=.*\p{L})[^/]"),
        listed=f"^{_any_of(_KEY_PREFIXES)}|^[0-9a-f]{{16,}}+$",
        harmless=rf"(?i)^{_any_of(_PLACEHOLDERS)}\W*+$|^[$<{{*/]",
        cues=_SECRET_WORDS,
        needs_cue=True,
    ),
    PiiKind(
        "access_key",
        r"[Agsx](?<![\w-].)[\w-]{19,}+",
        _make_regex_matcher("^(?=.*[0-9])|^[A-Z]{20}$"),
        listed=f"^{_any_of(_KEY_PREFIXES)}",
        harmless=f"^(?!{_any_of(_KEY_PREFIXES)})",
        cues=f"key|bearer|{_SECRET_WORDS}",
    ),
    PiiKind(
        "address",
        rf"[0-9](?<!\w.)[0-9]{{0,4}}+ (?:{_CAPITALISED} ){{1,3}}"
        rf"{_any_of(_STREET_TYPES + _AMBIGUOUS_STREET_TYPES)}\b",
        _make_regex_matcher("^[1-9]"),
        listed=f"{_any_of(_STREET_TYPES)}$",
        harmless="^(?:19|20)[0-9]{2} ",
        cues="lives|living|resides|address|home|ship",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,30}}+(?<!\b(?:Mrs?|Ms|Dr|Dear|Herr|Frau)) "
        rf"{_CAPITALISED}(?!\p{{L}})",
        _make_regex_matcher(r"^(\S+) (?!\1$)"),
        listed=f"^{_any_of(_GIVEN_NAMES)} ",
        harmless=rf"^(?!({_any_of(_GIVEN_NAMES)}) (?!\1$))",
        cues="mrs?|ms|dr|dear|name|patient|signed|regards|herr|frau|madame|monsieur|señora?",
    ),
)
LABELERS = ("regex", "gazetteer", "context")
# Additional span features, used by the final classifier but not by the labelers.
TRAITS = ("has_digit", "has_upper", "has_separator", "is_long", "follows_label")


def find_matches(text: Column, kind: PiiKind) -> Column:
    """Return leftmost non-overlapping matches of ``kind.pattern``, or null if the prefilter fails."""
    return F.when(
        text.contains(kind.needs), F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    )


def build_candidates(text: Column, matches: Column, kind: PiiKind) -> Column:
    """Build candidates with code point offsets, votes and features from `find_matches` output."""

    def locate_matches(segments: Column) -> Column:
        lengths = F.transform(
            matches, lambda value, i: F.length(segments[i]) + F.length(value)
        )

        def build_candidate(end: Column, i: Column) -> Column:
            left_context = F.right(segments[i], F.lit(CONTEXT_CHARACTERS))
            return _build_candidate_struct(kind, matches[i], left_context, end)

        return F.transform(_prefix_sums(lengths, F.size(matches)), build_candidate)

    # Wrap in a single-element array so that Spark splits the text once instead of once per match.
    candidates = F.transform(F.array(F.split(text, kind.pattern)), locate_matches)[0]
    return F.when(F.size(matches) > 0, candidates).otherwise(F.array())


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums with an O(n log n) Hillis-Steele scan; array appends would be O(n^2)."""

    def apply_scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(size).cast("int")), values, apply_scan_step
    )


def _build_candidate_struct(
    kind: PiiKind, value: Column, left_context: Column, end: Column
) -> Column:
    def is_preceded_by(keywords: str) -> Column:
        return left_context.rlike(
            rf"(?iU)(?<!\p{{L}})(?:{keywords})\b(?:\W+\w+){{0,2}}\W*$"
        )

    def vote(is_negative: Column, is_positive: Column, default: int = 0) -> Column:
        return F.when(is_negative, -1).when(is_positive, 1).otherwise(default)

    votes = (
        vote(~kind.well_formed(value), F.lit(True)),
        vote(value.rlike(kind.harmless), value.rlike(kind.listed)),
        vote(
            is_preceded_by("|".join(_NON_PII_KEYWORDS)),
            is_preceded_by(kind.cues),
            -int(kind.needs_cue),
        ),
    )
    features = (
        value.rlike("[0-9]"),
        value.rlike(r"\p{Lu}"),
        value.rlike(r"[^\p{L}0-9]"),
        F.length(value) >= 16,
        left_context.rlike(r"""[=:][\s"']*$"""),
    )
    return F.struct(
        F.lit(kind.name).alias("kind"),
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        *(
            column.cast("byte").alias(name)
            for name, column in zip(LABELERS + TRAITS, votes + features)
        ),
    )
