"""Edge-case input values. All values, including corrupted text, are synthetic test data."""

import json

NBSP = "\N{NO-BREAK SPACE}"
_WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
_NONCHARACTER = chr(0xFDD0)

NUMERIC_TEXTS = [
    *[
        "5",
        " 7 ",
        f"{NBSP}8{_WIDE_SPACE}",
        "\t9\n",
        "+3",
        "-0",
        "0",
        "007",
        "5.9",
        "5.",
        ".5",
        "1.200",
        "1e3",
        "1E-2",
    ],
    *[
        "2,5",
        "1.200,50",
        "1d",
        "2.5f",
        "0x1p3",
        "1_000",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "\x017",
        "",
        " ",
        "-",
        ".",
    ],
    *[
        "e5",
        "inf",
        "-Infinity",
        "+NaN",
        "-nan",
        "true",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ],
]
EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        NBSP,
        "NULL",
        "null",
        '"',
        '""',
        'say "hi", twice',
        "back\\slash\\",
        '\\"',
        "a\nb",
        "a\r\nb\r",
        "\n",
    ],
    *[
        " padded\t",
        "#1, first",
        "[]",
        "[sic] it is",
        '{"a": 1.50}',
        ": 12.50, true",
        "Größe 🏡",
        f"{_NONCHARACTER}5.9",
    ],
]
JSON_VALUES = [
    *[
        "5",
        "5.9",
        "-5.9",
        "12.50",
        "2.0",
        "1e3",
        "1E+2",
        "-0",
        "0.0",
        "1e400",
        "3000000000",
        "12345678901234567890123",
    ],
    *[
        "true",
        "false",
        "null",
        "[]",
        "[1.5, true]",
        '{"a": {"b": [null, [2]]}}',
        '"\\u005b1]"',
    ],
    *(
        json.dumps(text, ensure_ascii=len(text) % 2 == 0)
        for text in NUMERIC_TEXTS + EDGE_CASE_TEXTS
    ),
]
HREFS = [
    *[
        "/expose/1",
        "/expose/2#fotos",
        "../../expose/3",
        "./a/../../../expose/4",
        "//www.portal-c.example/expose/5",
    ],
    *[
        "HTTPS://M.Portal-C.example:8/x#top",
        "https://portal-c.example@partner.test/",
        "https://notportal-c.example/",
    ],
    *[
        "https://ads.test/?to=portal-c.example",
        "javascript:void(0)",
        "",
        "?",
        "#top",
        "..",
        "a//b/.",
        "?a=1&amp;b=2",
    ],
]
DEPOSIT_EDGE_CASES = [
    *[
        "1.200",
        "850.5",
        "850.55",
        "850.555",
        "1.200,5",
        "1.200,- €",
        "1200,50€",
        "1.200.300  EUR",
        "12.34,5",
        "1,234",
    ],
    *[
        "3 Kaltmieten",
        "2,5 monatsmieten",
        "3NKM",
        f" 900{NBSP}",
        f"900{NBSP}€",
        "keine",
        "€",
        "1.",
        "-5",
        " ",
        None,
    ],
]
MOVE_IN_DATE_EDGE_CASES = [
    *[
        "1.6.2025",
        "AB 01.06.2025",
        "ab ab 1.6.2025",
        "31.02.2025",
        "29.2.2024",
        "2025-06-01",
        "2025-6-1",
        "1.1.1899",
    ],
    *[
        "31.12.9999",
        "0.1.2025",
        "1.13.2025",
        " Sofort ",
        "ab sofort",
        "IMMEDIATELY",
        "ab ",
        "Mitte Mai",
        NBSP,
        None,
    ],
]
POSTCODES = [10115, 10117, 20095, 20097, 80331, 99999]
