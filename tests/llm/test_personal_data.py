import re

from tessera.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

# Addresses and numbers made up for the test.
TEXTS = [
    "Mail a.b@c.example_d@e.example, or x@y.", "🙂 ünï+tag@mail-5.example.com.", "1.2.3.4.5.6.7.8 and 300.1.1.1 and 001.02.3.255",
    "Card 4111 1111 1111 1111 and 4111-1111-1111-1112, 12  4111111111111111", "+1 (743) 555-3824 +123 +44 20 7946 0958 12 34 5",
    "Call +1 4465758382889437 4465758382889437 now", "9" * 3000 + "@" + "a." * 2000, "a" * 30000 + "@", "+" * 50 + "1" * 12,
    "no data here", "", None, "Version 10.2.3.4 of the tool", "7 4-1 5", "+1 (743) 555-3824 +1 (743) 555-3824",
]


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def by_hand(text: str) -> list[tuple]:
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items(), 1):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            valid = {"email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in match.group().split(".")),
                     "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}[kind]()
            if valid:
                spans.append((match.start(), rank, match.end(), kind))
    return sorted(spans)


def test_strict_spans_equal_a_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert [tuple(s)[:4] for s in found[i] if s["strict"]] == by_hand(text or ""), text


def test_labellers_are_weighed_by_agreement(spark):
    rows = [(1, 1, 1, 1, 1, 60), (0, 1, 1, 0, 1, 25), (1, 1, -1, 1, -1, 20), (0, -1, -1, 1, -1, 40), (0, -1, 0, -1, -1, 50)]
    votes = spark.createDataFrame(rows, "by_form int, by_check int, by_list int, by_context int, by_edge int, n long")
    prior, reliability = personal_data.estimate_reliabilities(votes)
    assert 0.3 < prior < 0.7
    assert reliability["by_check", 1][0] > 0.9 > 0.2 > reliability["by_check", 1][1]


def test_loose_forms_are_learned_from_strict_ones(spark):
    # Made-up contacts: many plain ones teach what surrounds personal data.
    rows = [(i, f"Contact name{i}@host{i}.example.org or phone +1 (743) 555-{1000 + i}.") for i in range(200)]
    rows += [(1000, "Contact ann (at) host (dot) org for more."), (1001, "Please phone (743) 555-3824 today.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert found[1001] == ["phone"] and found[1000] == ["email"] and found[3] == ["email", "phone"]


def test_masking(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert len(masked) == len(TEXTS) and masked[11] is None and masked[9] == TEXTS[9]
    assert masked[14] == "[PHONE] [PHONE]" and masked[1] == "🙂 ünï[EMAIL]."
    assert not any(by_hand(text or "") for text in masked.values())
    odd = personal_data.mask_personal_data(odd_docs)
    assert odd.columns == odd_docs.columns and odd.count() == odd_docs.count()
    assert odd.where("doc_id = 10").first()["text"] == "Write to [EMAIL] today."
    assert personal_data.mask_personal_data(no_docs).count() == personal_data.find_personal_data(no_docs).count() == 0


def test_masking_many_spans_of_a_long_text(spark):
    # Made-up addresses, with characters outside the basic plane between them.
    text = "".join(f"{'🙂' * (i % 5)} ü mail a{i}@b{i}.example.org now\n" for i in range(20000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert personal_data.mask_personal_data(docs).first()["text"] == re.sub(PATTERNS["email"], "[EMAIL]", text)
