"""Personal data. Every address and number here is made up for the test."""

import random
import re

from tests.llm.support import documents, make_edge_case_rows
from tests.support.compare import assert_same_rows, collect_dicts
from tuneloom.llm.pii import find_pii

OBFUSCATED_PII = [
    ("email", "jane.doe [at] example [dot] com"),
    ("email", "Jane(AT)mail(dot)example.org"),
    ("email", "jane at example dot co dot uk"),
    ("email", "jane.doe at example.com"),
    ("email", "j\N{CYRILLIC SMALL LETTER A}ne\N{FULLWIDTH COMMERCIAL AT}example.com"),
    ("email", "ja\N{ZERO WIDTH SPACE}ne@exam\N{SOFT HYPHEN}ple.com"),
    ("ip", "192[.]0[.]2[.]44"),
    ("ip", "one nine two dot zero dot two dot four four"),
    ("card", "Four one one one 1111 1111 one one one one"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "4111 1111 111 one 1111"),
    ("phone", "plus one five five five, zero one zero, zero one nine nine"),
    ("phone", "+49 drei null 555 null eins 99"),
]
NON_PII_TEXTS = [
    "Sold at example.com, at 10.30 or at 1.5 times the price.",
    "Look at the dot com boom: no one had two or three plans.",
    "Version 1.2.3 of 300.1.1.1 came in 2020, plus 1234567890 more. 4111 1111 1111 1112",
    "Привет, мир. Καλημέρα κόσμε.",
]


def extract_digits(text):
    return [int(char) for char in re.sub("[^0-9]", "", text)]


def is_luhn_valid(digits):
    doubled = "".join(str(digit * (1 + i % 2)) for i, digit in enumerate(digits[::-1]))
    return sum(extract_digits(doubled)) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 12 <= len(extract_digits(s)) <= 19
        and is_luhn_valid(extract_digits(s)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(extract_digits(s)) <= 15),
}


def brute_force_pii_spans(text):
    spans = [
        (*match.span(), kind, False)
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_unobfuscated_spans_match_backtracking_regexes(spark):
    rng = random.Random(3)
    fragments = [
        *"0012599..  -+@(aé😀",
        "4111",
        "255.",
        "0000256.",
        "1.1.",
        "a.b",
        "+1 555",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(120)))) for n in range(3000)
    ]
    expected = [(doc_id, brute_force_pii_spans(text)) for doc_id, text in rows]
    assert {span[2] for _, spans in expected for span in spans} == set(PII_RULES)
    result_df = find_pii(documents(spark, rows))
    assert_same_rows(
        result_df.selectExpr("doc_id", "filter(spans, s -> NOT s.disguised)"), expected
    )


def test_obfuscated_spans_map_to_original_offsets(spark):
    prefix = "😀\N{ZERO WIDTH SPACE} nine nine [dot] İ; "
    rows = [
        (n, f"{prefix}{text}, thanks") for n, (_, text) in enumerate(OBFUSCATED_PII)
    ]
    expected = [
        (
            n,
            [(len(prefix), len(prefix + text), kind, True)],
            f"{prefix}[{kind.upper()}], thanks",
        )
        for n, (kind, text) in enumerate(OBFUSCATED_PII)
    ]
    assert_same_rows(find_pii(documents(spark, rows)), expected)


def test_redaction_merges_overlapping_spans(spark):
    rows = [(1, "é 192.0.2.1@example.com or +1 (555) 010-0199.")]
    [result] = collect_dicts(find_pii(documents(spark, rows)))
    assert [span["kind"] for span in result["spans"]] == ["email", "ip", "phone"]
    assert result["redacted"] == "é [EMAIL] or [PHONE]."


def test_non_pii_and_edge_case_rows_are_not_redacted(spark):
    pathological_texts = [
        "1" * 300_000,
        "a@" * 100_000,
        "0" * 9000 + "256.1.1.1",
        "one " * 50_000,
    ]
    rows = [*enumerate(NON_PII_TEXTS + pathological_texts), *make_edge_case_rows(100)]
    expected = [(doc_id, [], text or "") for doc_id, text in rows]
    assert_same_rows(find_pii(documents(spark, rows)), expected)
    assert find_pii(documents(spark, [])).count() == 0
