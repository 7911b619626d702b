import random

from tidemark.llm import line_dedup
from tidemark.llm.line_dedup import dedup_lines, index_keys, probe_places, within


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(line, edits):
    line = bytearray(line)
    for _ in range(edits):
        at = random.randrange(len(line))
        line[at : at + random.choice([0, 1])] = bytes(random.choices(b"abc", k=random.choice([0, 1])))
    return bytes(line)


def test_distance_and_keys_agree_with_the_full_table():
    random.seed(7)
    for _ in range(1500):
        a = bytes(random.choices(b"abc", k=random.randint(30, 50)))
        b = changed(a, random.randint(0, 4))
        near = distance(a, b) <= 2
        assert within(a, b, 2) == near
        if near and len(b) >= 30:
            probes = {line_dedup._key(n, i, b[s:e]) for n, i, s, e in probe_places(len(b))}
            assert probes & set(index_keys(a))


def test_common_lines_stay_once(spark):
    common, near = "Subscribe to our letter for more news.", "Subscribe to our letter for mere news!"
    body = lambda i: f"Text number {i * 7919} that only this document has, {i}."
    rows = [(i, f"{body(i)}\n{common}\n{body(-i)}", "x") for i in range(1, 9)]
    rows += [(20, f"{body(20)}\n{near}\n\n{body(-20)}", "x"), (21, common, "x"), (22, None, "x"), (23, "", "x"), (None, f"{body(24)}\n{common}", "x")]
    rows.append((1, rows[0][1], "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    found = {r.doc_id: r for r in dedup_lines(docs, common_in=5).collect()}
    assert common in found[1].text and found[1].n_removed == 0
    assert all(found[i].text == f"{body(i)}\n{body(-i)}" for i in range(2, 9))
    assert found[20].text == f"{body(20)}\n\n{body(-20)}" and found[None].text == body(24)
    assert found[21].text == common and found[22].text is None and found[23].text == ""
    assert dedup_lines(docs, common_in=5).count() == len(rows)
    assert dedup_lines(docs.limit(0)).count() == 0


def test_lines_of_few_documents_and_numbered_ones_stay_once(spark):
    random.seed(3)
    prose = lambda: "".join(random.choices("abcdefghij ", k=300))
    twice, short = prose()[:80], "A heading"
    rows = [(i, f"{prose()}\nPrinted for the archive as sheet {i:02} of 40\n{prose()}") for i in range(1, 40)]
    rows += [(50, f"{prose()}\n{twice}\n{short}"), (51, f"{short}\n{twice}\n{prose()}")]
    found = {r.doc_id: r for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in found if "Printed for" in found[i].text] == [1]
    assert twice in found[50].text and twice not in found[51].text
    assert short in found[50].text and short in found[51].text
    assert sum(r.n_removed for r in found.values()) == 39


def test_long_licences_go_and_copies_stay_for_document_dedup(spark):
    random.seed(4)
    prose = lambda n: "".join(random.choices("abcdefghij ", k=n))
    licence, quoted = "\n".join(prose(200) for _ in range(5)), prose(400)
    own = {i: prose(90) for i in range(12)}
    body = [prose(200) for _ in range(10)]
    rows = [(i, f"{own[i]}\n{licence}") for i in own]
    rows += [(20, "\n".join(body)), (21, "\n".join([*body[:9], prose(200)])), (30, f"{prose(3000)}\n{quoted}"), (31, f"{own[0][::-1]}\n{quoted}")]
    found = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == rows[0][1] and all(found[i] == own[i] for i in range(1, 12))
    assert found[20] == rows[12][1] and found[21] == rows[13][1]
    assert found[31] == own[0][::-1]
