import hashlib
import random
import re

from pyspark.sql import functions as F

from eventmart.llm.pii import detect_pii, redact
from eventmart.llm.queries import personal_data
from tests.llm.corpora import documents, generate_text, read_sample_rows

JVM_ONLY = True

# All names, numbers, addresses and keys in this file are synthetic test data.
EXTENDED_PII_CASES = {
    "Please call (212) 555-0187 today.": "Please call [local_phone] today.",
    "😀 write to jo.doe [at] example [dot] com now": "😀 write to [spelled_email] now",
    "The SSN is 123-45-6780, the IBAN GB82 WEST 1234 5698 7654 32.": (
        "The SSN is [national_id], the IBAN [bank_account]."
    ),
    "Dear Maria Schmidt, ask Dr. Zork Quux at 12 Elm Tree Road.": "Dear [name], ask Dr. [name] at [address].",
    "Amex card 3782 822463 10005 from host 2001:db8::ff00:42": "Amex card [short_card] from host [ipv6]",
    'token = "abcdef0123abcdef4567abcdef89"': 'token = "[secret]"',
    "phone +1 (212) 555-0187 or a@b.org": "phone [phone] or [email]",
}
PII_FREE_TEXTS = [
    "Released under the General Public License in New York at 12:30:45.",
    "Order 4000000000001 and commit: abcdef0123abcdef4567abcdef89, part 000-12-3456.",
    "Purple Haze is a song. Version 1.2.3.999 came in 1984.",
]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_base_pii_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: all(
                float(octet) <= 255 for octet in value.split(".")
            ),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"0123456789....@@+ -(_é😀a",
        "255",
        "256",
        "4111 1111 1111 1111",
        "x.y",
        "+49 ",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8 0001.2.3.000255 9.9.9.9999999999999999999999",
        "7 " * 50_000,
    ]
    texts += [
        "a@" + "b." * 20_000,
        "1.2.3.4 " * 5000,
        generate_text(0, 20_000) + " end@example.com",
    ]
    texts += ["".join(rng.choices(parts, k=80)) for _ in range(400)]
    rows = [*enumerate(texts), (2, texts[2]), (None, "me@example.com")]
    actual = detect_pii(documents(spark, rows))[0].collect()
    assert len(actual) == len(rows)
    for doc_id, spans in actual:
        base_spans = [(span.kind, span.start, span.end) for span in spans if span.base]
        assert sorted(base_spans) == sorted(find_base_pii_spans(dict(rows)[doc_id]))


def test_classifier_detects_extended_pii_without_false_positives(spark):
    docs = documents(spark, list(enumerate([*EXTENDED_PII_CASES, *PII_FREE_TEXTS])))
    annotated = detect_pii(docs)[0].join(docs.select("doc_id", "text"), "doc_id")
    redacted = dict(
        annotated.select("text", redact(F.col("text"), F.col("spans"))).collect()
    )
    assert redacted == EXTENDED_PII_CASES | dict(zip(PII_FREE_TEXTS, PII_FREE_TEXTS))


def test_conflicting_labeler_gets_low_reliability(spark):
    rows = [
        (doc_id, f"order contact user{doc_id}@example.com") for doc_id in range(200)
    ]
    reliabilities = detect_pii(documents(spark, rows))[1].reliabilities
    assert (
        reliabilities["context_technical"] < 0.5
        and reliabilities["gazetteer_mail_domain"] > 0.95
    )


def test_sample_matches_reference_regexes(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    for row in personal_data(spark, sample_dir).collect():
        spans = find_base_pii_spans(texts.pop(row.doc_id))
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == expected
    assert not texts


def test_empty_input(spark):
    assert detect_pii(documents(spark, []))[0].collect() == []
