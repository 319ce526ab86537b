"""Cross-site lines against plain counting."""

from pyspark.sql import functions as F

from cartwheel.llm.boilerplate import remove_shared_lines


def test_equals_plain_counting(documents):
    rows = []
    for i in range(60):
        lines = [f"own line number {i}", "Too short"]
        lines += [f"shared by exactly {n} sites" for n in (7, 9, 10, 11, 14, 20) if i % 20 < n]
        rows.append((i, "\n".join(lines) + " \n", "en", f"site{i % 20}", 1))
    rows += [(70, None, "en", "site1", 0), (71, "", None, None, None), (72, "shared by exactly 9 sites", "en", None, 1)]
    out = remove_shared_lines(documents(rows).withColumn("removed_lines", F.lit(5))).collect()
    assert len(out) == len(rows)
    got = {r.doc_id: (r.text, r.removed_lines_) for r in out}
    for i, text, *_ in rows:
        kept = [l for l in (text or "").split("\n") if i == 0 or l.strip() not in {f"shared by exactly {n} sites" for n in (10, 11, 14, 20)}]
        assert got[i] == (None if text is None else "\n".join(kept), len((text or "").split("\n")) - len(kept))


def test_lines_of_few_words(documents):
    """Made-up pages: short notices and sentences without blanks go, everyday words stay until very many sites have them."""
    shared = ["Privacy Policy", "All rights reserved", "本网站的所有内容均受版权保护", "Read more", "Yes", "}"]
    rows = [(i, "\n".join([*shared, f"own line {i}"]), "en", f"site{i}", 1) for i in range(40)]
    got = {r.doc_id: r.text.split("\n") for r in remove_shared_lines(documents(rows)).collect()}
    assert got[0] == [*shared, "own line 0"]
    assert all(got[i] == ["Yes", "}", f"own line {i}"] for i in range(1, 40))


def test_empty_table_and_repeated_rows(documents):
    assert remove_shared_lines(documents([])).count() == 0
    rows = [(1, "the very same line\nx", "en", "a", 1)] * 3 + [(None, "the very same line", "en", "b", 1)]
    assert sorted(r.text for r in remove_shared_lines(documents(rows), sites=2).collect()) == ["the very same line"] + ["the very same line\nx"] * 3
