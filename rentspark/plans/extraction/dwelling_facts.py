"""Extraction of dwelling attributes from German or English free text on HTML offer pages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_instr,
    regexp_replace,
    when,
)

from rentspark.functions.columns import Scalar, decode, first_matching_label
from rentspark.functions.dates import utc_day
from rentspark.functions.offer_terms import move_in_kind, parse_available_date
from rentspark.functions.text import extract, trim
from rentspark.operators.html import JOINED_TEXT, ExtractionRule, extract_html
from rentspark.operators.ranking import last_per_key
from rentspark.schemas import PORTAL_C
from rentspark.sources import portal_c
from rentspark.sources.tables import RESPONSE_ORDER, filter_ok_responses, read_table

_RULES = {
    "title": portal_c.RULES["title"],
    "quick": portal_c.RULES["quick"],
    "dwelling": ExtractionRule(
        "div.section_label:contains(Die Wohnung):first ~ div.section_content",
        JOINED_TEXT,
    ),
    "equipment": ExtractionRule(
        "div.section_label:contains(Ausstattung):first ~ div.section_content",
        JOINED_TEXT,
    ),
}

# Keyword patterns for each type of flat, most specific first.
DWELLING_TYPES = {
    "maisonette": "maisonette(?:wohnung)?|galeriewohnung|duplex",
    "loft": "loft(?:wohnung)?",
    "penthouse": "pent(?:house|haus)(?:wohnung)?",
    "attic_flat": "(?:dach(?:gescho(?:ss|ß))?|dg|mansarden)-?wohnung|attic (?:flat|apartment)",
    "apartment": r"\p{L}*app?arte?ment|studio",
    "flat": r"\p{L}*wohnung|whg|flat",
}
# Patterns for house keywords, and for phrases that mention a house only as the dwelling's location.
HOUSE_PATTERN = (
    "(?:reihen(?:end|eck|mittel)?|doppel|(?:ein|zwei)familien|stadt|land|bauern|fachwerk)?haus(?:hälfte)?"
    "|efh|dhh|bungalow|(?:stadt)?villa|(?:town|farm)?house|cottage"
)
_HOUSE_AS_LOCATION_PATTERN = rf"(?iU)\b(?:im|in|eine[rs]|des|am|of|at)(?: [\p{{L}}-]+){{0,3}}? (?:{HOUSE_PATTERN})\b"

# Keyword patterns for each amenity.
AMENITY_PATTERNS = {
    "balcony": r"\p{L}*balkon(?:e|en)?|loggia|balcon(?:y|ies)",
    "terrace": r"\p{L}*terrassen?|terrace|patio",
    "garden": "(?:privat|gemeinschafts|vor)?garten(?:anteil|(?:mit)?(?:be)?nutzung)?|garden",
    "cellar": "keller(?:raum|abteil)?|unterkellert|cellar",
    "lift": "(?:personen)?aufzug|fahrstuhl|lift|elevator",
    "fitted_kitchen": "einbauküche|ebk|(?:fitted|built-in) kitchen",
    "built_in_wardrobes": "einbauschr(?:ank|änke)",
    "shelves": "regale?|shelves",
    "floorboards": "(?:holz)?dielen(?:boden)?|floorboards",
    "parquet": r"\p{L}*parkett(?:boden)?|parquet",
    "laminate": "laminat(?:e|boden)?",
    "tiles": "fliesen(?:boden)?|gefliest(?:e[mnrs]?)?|tile[sd]",
    "double_glazing": "doppel(?:fenster|verglasung)|double[ -]glaz(?:ing|ed)",
    "shutters": "rolll?[aä]den|shutters",
    "sliding_doors": "schiebetür(?:en)?|sliding doors?",
    "ceiling_lights": "deckenleuchten?|ceiling lights?",
    "sockets": "steckdosen?|sockets",
    "radiators": "heizkörper|radiators?",
    "underfloor_heating": "fu(?:ß|ss)bodenheizung|underfloor heating",
    "bathtub": "(?:bade)?wanne|bathtub",
}

# Floor-level vocabulary: named floors, ordinals from the first floor up, and synonyms for 'floor'.
NAMED_FLOORS = {
    0: "erdgescho(?:ss|ß)(?:wohnung)?|(?:hoch)?parterre|eg|ground[ -]floor",
    -1: "souterrain(?:wohnung)?|untergescho(?:ss|ß)|ug|basement",
}
ORDINALS = {
    "german": "erste zweite dritte vierte fünfte sechste siebte achte neunte zehnte elfte zwölfte".split(),
    "english": "first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth".split(),
}
_FLOOR_WORD_PATTERN = "(?:stock(?:werk)?|(?:ober)?gescho(?:ss|ß)|og|etage|floor|storey)"
_ORDINAL_TO_NUMBER = {
    word: number for words in ORDINALS.values() for number, word in enumerate(words, 1)
}
_NUMERIC_FLOOR_PATTERNS = (
    rf"(?iU)(?<![\d.])(\d{{1,2}})(?:\.|st|nd|rd|th|(?= ?og))[ -]?{_FLOOR_WORD_PATTERN}\b",
    rf"(?iU)\b{_FLOOR_WORD_PATTERN}:? ?(\d{{1,2}})\b(?![.,]\d)",
)
_ORDINAL_FLOOR_PATTERN = (
    rf"(?iU)\b({'|'.join(_ORDINAL_TO_NUMBER)})[mnrs]?[ -]{_FLOOR_WORD_PATTERN}\b"
)

# Date vocabulary: the day assumed for each part of a month, and month names.
MONTH_PART_TO_DAY = {
    "anfang": 1,
    "mitte": 15,
    "ende": 28,
    "early": 1,
    "mid": 15,
    "late": 28,
    "end of": 28,
}
MONTHS = {
    "german": "januar februar märz april mai juni juli august september oktober november dezember".split(),
    "english": "january february march april may june july august september october november december".split(),
}
_MONTH_TO_NUMBER = {
    name: number for names in MONTHS.values() for number, name in enumerate(names, 1)
}
# Capture groups: day, part of the month, month name, year.
_NAMED_MONTH_PATTERN = (
    rf"(?:(\d{{1,2}})(?:\.|st|nd|rd|th)? |({'|'.join(MONTH_PART_TO_DAY)})[ -])?({'|'.join(_MONTH_TO_NUMBER)})"
    r"(?: ((?:19|20)\d\d))?"
)
_NUMERIC_DATE_PATTERN = r"\d{1,2}\.\d{1,2}\.(?:\d\d){1,2}|\d{4}-\d\d-\d\d"
_IMMEDIATE_PATTERN = "sofort|immediately|now"
_BY_ARRANGEMENT_PATTERN = "vereinbarung|absprache|offen|arrangement|agreement"

# A move-in date is identified by a keyword before it (e.g. 'Einzug') or after it (e.g. 'beziehbar').
_MOVE_IN_VALUE_PATTERN = f"((?:{_NUMERIC_DATE_PATTERN}|{_NAMED_MONTH_PATTERN}|{_IMMEDIATE_PATTERN}|{_BY_ARRANGEMENT_PATTERN})\\b)"
_MOVE_IN_PREFIX_PATTERN = r"(?iU)\b(?:bezug(?:sfrei|sfertig|stermin)?|einzug|mietbeginn|verfügbar|frei|available|move-in)\b"
_MOVE_IN_PATTERNS = (
    rf"{_MOVE_IN_PREFIX_PATTERN}[:\s]++(?:(?:ab|zum|dem|ist|nach|ca\.|from|by|on|date)[:\s]++)*{_MOVE_IN_VALUE_PATTERN}",
    rf"(?iU)\b{_MOVE_IN_VALUE_PATTERN} (?:bezugsfrei|bezugsfertig|beziehbar|verfügbar|frei|zu vermieten|available)\b",
    r"(?iU)\b(?:bezug|bezugsfrei|frei ab|available from)\b:?\s*([^\n,;]+)",
)
_VIEW_PATTERN = r"(?iU)\b(?:blick|view) ([^\n,]+)"

# Negated features: everything from a word like 'ohne' to the end of its clause, or a term followed by a negation.
_FEATURE_TERM_PATTERN = r"(?:fitted |built-in |double |underfloor )?[\p{L}-]++"
_NEGATED_FEATURE_PATTERN = (
    rf"(?iU)\b{_FEATURE_TERM_PATTERN}(?: (?:und|oder|and|or) {_FEATURE_TERM_PATTERN})? ?(?:[:?–-] ?(?:nein|no|kein(?:er?)?)\b(?! \p{{L}})"
    r"|:? ?(?:ist |sind |is )?(?:leider )?(?:nicht vorhanden|gibt es (?:leider )?nicht|not available|not included))"
    r"|\b(?:ohne|kein(?:e[mnr]?)?|weder|no|without|neither)\b"
    r"(?:(?!\b(?:mit|aber|dafür|jedoch|sondern|im|in|with|but|on)\b)[^\n,.;:!])*+"
)


def extract_dwelling_facts(offer_texts: DataFrame) -> DataFrame:
    """Add dwelling_type, floor_level, move_in_kind, move_in_on, fittings and view.

    `offer_texts` must have the page `title`, the `dwelling` description, additional `features` and the `seen_on`
    date. A month without a year, as in 'Mitte Mai', resolves to between two months before and nine after `seen_on`.
    """
    dwelling = col("dwelling")
    seen_on = col("seen_on")
    move_in_text = col("_move_in")
    kind = col("_kind")
    amenities = [
        when(_contains_words(col("_present"), pattern), name)
        for name, pattern in AMENITY_PATTERNS.items()
    ]
    full_year_text = regexp_replace(move_in_text, r"\.(\d\d)\z", ".20$1")
    kind_conditions = {
        "approximate": isnotnull("_day") & ~move_in_text.rlike(r"^\d"),
        "by_arrangement": _contains_words(move_in_text, _BY_ARRANGEMENT_PATTERN),
        "immediate": _contains_words(move_in_text, _IMMEDIATE_PATTERN),
    }
    return (
        offer_texts.withColumn(
            "_present",
            regexp_replace(
                concat_ws("\n", dwelling, "features"), _NEGATED_FEATURE_PATTERN, ""
            ),
        )
        .withColumn(
            "_move_in",
            trim(
                coalesce(*(extract(dwelling, pattern) for pattern in _MOVE_IN_PATTERNS))
            ),
        )
        .withColumn(
            "_day",
            coalesce(
                parse_available_date(full_year_text),
                _parse_named_month_date(move_in_text, seen_on),
            ),
        )
        .withColumn(
            "_kind",
            first_matching_label(
                kind_conditions, otherwise=move_in_kind(move_in_text, col("_day"))
            ),
        )
        .select(
            *offer_texts.columns,
            coalesce(
                _extract_dwelling_type(dwelling), _extract_dwelling_type(col("title"))
            ).alias("dwelling_type"),
            _extract_floor_level(dwelling).alias("floor_level"),
            kind.alias("move_in_kind"),
            when(kind == "immediate", seen_on)
            .otherwise(col("_day"))
            .alias("move_in_on"),
            concat_ws(",", *amenities).alias("fittings"),
            extract(dwelling, _VIEW_PATTERN).alias("view"),
        )
    )


def dwelling_facts_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract dwelling type, floor, move-in date, amenities and view from each HTML offer's latest non-empty page.

    Amenities are comma-separated in `fittings`. Unspecified values are null, or 'missing' for `move_in_kind`.
    """
    pages = extract_html(
        filter_ok_responses(read_table(spark, data_dir, "detail_docs"), PORTAL_C),
        "body",
        _RULES,
    )
    offer_texts = pages.select(
        "url",
        *RESPONSE_ORDER,
        coalesce("page.title", "page.quick.summary").alias("title"),
        "page.dwelling",
        concat_ws("\n", "page.quick.facts", "page.equipment").alias("features"),
        utc_day("fetched_at").alias("seen_on"),
    )
    latest = last_per_key(
        offer_texts.dropna("all", subset=["title", "dwelling"]), ["url"], RESPONSE_ORDER
    )
    return extract_dwelling_facts(latest).drop(
        "fetched_at", "title", "dwelling", "features", "seen_on"
    )


def _whole_word_pattern(pattern: str) -> str:
    return rf"(?iU)\b(?:{pattern})\b"


def _contains_words(text: Column, pattern: str) -> Column:
    return text.rlike(_whole_word_pattern(pattern))


def _classify_text(text: Column, label_patterns: Mapping[Scalar, str]) -> Column:
    return first_matching_label(
        {
            label: _contains_words(text, pattern)
            for label, pattern in label_patterns.items()
        }
    )


def _extract_dwelling_type(text: Column) -> Column:
    """Classify the dwelling type. Text may mention both a flat and its building, so the first mention is used."""
    house_pos = regexp_instr(
        regexp_replace(text, _HOUSE_AS_LOCATION_PATTERN, ""),
        lit(_whole_word_pattern(HOUSE_PATTERN)),
    )
    flat_pos = regexp_instr(
        text, lit(_whole_word_pattern("|".join(DWELLING_TYPES.values())))
    )
    is_house = (house_pos > 0) & ((flat_pos == 0) | (house_pos < flat_pos))
    return when(is_house, "house").otherwise(_classify_text(text, DWELLING_TYPES))


def _extract_floor_level(text: Column) -> Column:
    numeric_floors = (
        extract(text, pattern).try_cast("int") for pattern in _NUMERIC_FLOOR_PATTERNS
    )
    ordinal_floor = decode(
        lower(extract(text, _ORDINAL_FLOOR_PATTERN)), _ORDINAL_TO_NUMBER
    )
    return coalesce(*numeric_floors, ordinal_floor, _classify_text(text, NAMED_FLOORS))


def _parse_named_month_date(text: Column, seen_on: Column) -> Column:
    day, month_part, month_name, year = (
        lower(extract(text, rf"(?iu)^{_NAMED_MONTH_PATTERN}\z", group))
        for group in range(1, 5)
    )
    month = create_map(
        *(lit(item) for pair in _MONTH_TO_NUMBER.items() for item in pair)
    )[month_name]
    inferred_year = F.year(
        add_months(seen_on, pmod(month - F.month(seen_on) + 2, 12) - 2)
    )
    day = coalesce(day.cast("int"), decode(month_part, MONTH_PART_TO_DAY, otherwise=1))
    return concat(
        coalesce(year.cast("int"), inferred_year), lit("-"), month, lit("-"), day
    ).try_cast("date")
