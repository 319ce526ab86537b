"""Personal data against plain patterns in Python; all names and numbers are invented for the tests."""

import random
import re

from pyspark.sql import functions as F

from cartwheel.llm.sanitising import find_personal_data, sanitised


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text or "") if ok(m[0])]


def test_patterns_equal_python(documents):
    rng = random.Random(8)
    bits = ["a", "b.c", "@", "@x.y", ".", "..", "-", " ", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (235) 555-3833", "10.0.0.1", "010.2.3.400", "1", "23", "é", "𝒳", "\n", "_", "+", "%"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 25))) for _ in range(1500)]
    texts += [None, "", "1 " * 20_000, "a" * 50_000 + "@b.c", "x@" + "a." * 9_000 + "b", "1" * 20_000]
    got = find_personal_data(documents(list(enumerate(texts))), support=10**6).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in got} == {i: plain(t) for i, t in enumerate(texts)}


def test_disclosing_word_is_found_and_replaced(documents):
    rng = random.Random(1)
    filler = lambda: " ".join(f"w{rng.randrange(60)}" for _ in range(12))
    rows = [(i, f"{filler()} Zorblatt wrote from zor@mail.example today {filler()}") for i in range(5)]
    rows += [(i, f"{filler()} today u{i}@mail.example {filler()}") for i in range(5, 200)] + [(300, None), (300, None)]
    found = find_personal_data(documents(rows)).withColumn("clean", sanitised(F.col("text"), F.col("spans"))).collect()
    assert len(found) == len(rows)
    for r in found:
        terms = {s.value for s in r.spans if s.kind == "term"}
        assert terms == ({"Zorblatt", "wrote", "from"} if r.doc_id < 5 else set())
        assert "@" not in r.clean and "Zorblatt" not in r.clean and ("[EMAIL]" in r.clean) == (r.doc_id < 300)


def test_disclosing_word_is_marked_everywhere(documents):
    """The made-up name stands far from the address, twice, and once in a text without the address."""
    rng = random.Random(2)
    filler = lambda n=40: " ".join(f"w{rng.randrange(60)}" for _ in range(n))
    rows = [(i, f"Zorblatt {filler()} zor@mail.example {filler()}\nzorblatt") for i in range(8)]
    rows += [(8, f"{filler()} Zorblatt {filler()}")] + [(i, filler()) for i in range(9, 200)]
    found = find_personal_data(documents(rows)).withColumn("clean", sanitised(F.col("text"), F.col("spans"))).collect()
    for r in found:
        terms = [s for s in r.spans if s.kind == "term"]
        assert [s.value for s in terms] == (["Zorblatt", "zorblatt"] if r.doc_id < 8 else ["Zorblatt"] if r.doc_id == 8 else [])
        assert all(r.text[s.start : s.end] == s.value for s in terms) and "zorblatt" not in r.clean.lower()


def test_values_of_telling_names_are_secret(documents):
    """Made-up keys: a name with different random values gives them away, one with a single value does not."""
    rng = random.Random(5)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(36)) + "a1b2"
    keys = [key() for _ in range(6)]
    rows = [(i, f'é one access_key = "{k}" two') for i, k in enumerate(keys)] + [(6, f"Access_Key={keys[0]}")]
    rows += [(10 + i, f"build: a1b2c3d4e5f6a7b8 size=1200 page {i}") for i in range(5)] + [(20, "name=spring2024newsletter"), (21, "= " + keys[1])]
    found = find_personal_data(documents(rows)).withColumn("clean", sanitised(F.col("text"), F.col("spans"))).collect()
    for r in found:
        own = [r.text[s.start : s.end] for s in r.spans if s.kind == "secret"]
        assert own == ([keys[r.doc_id % 6]] if r.doc_id < 7 else [])
        assert r.doc_id >= 7 or keys[r.doc_id % 6] not in r.clean


def test_empty_table(documents):
    assert find_personal_data(documents([])).count() == 0
