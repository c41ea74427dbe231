"""Personal data in single texts with very many numbers."""

from roadwatch.llm import personal_data


def test_texts_full_of_numbers(spark):
    # Made-up addresses and numbers.
    parts = [f"at 10.0.{i // 250}.{i % 250} \U0001f600{i}" for i in range(20_000)]
    docs = spark.createDataFrame([(1, " ".join(parts), "clash", "clash")], "doc_id long, text string, base string, added string")
    found = personal_data.find_personal_data(docs).first()
    want, at = [], 0
    for part in parts:
        address = part.split()[1]
        want += [("ip", at + 3, at + 3 + len(address))]
        at += len(part) + 1
    assert [tuple(s) for s in found.base] == want and found.added == []
