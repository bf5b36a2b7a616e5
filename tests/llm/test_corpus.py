"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import (decontamination, host_quality, line_dedup, personal_data, repeated_text, shingle_join, source_mixing,
                        token_counts, toxicity, url_rules)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns whose names the operators use inside.
SCHEMA = "doc_id bigint, text string, source string, node bigint, size string, copies string, id string"


def prose(rng, n):
    return " ".join(rng.choice("bilo taru men sko vand ret ulm pira dono keta fisk oran".split()) + rng.choice("aeiou")
                    + str(rng.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = prose(rng, 120)
    shared = prose(rng, 12)
    texts = [None, "", " \n ", "one two", "One  TWO", base, base.upper(), base]
    for i in range(12):  # near copies: one to four words replaced
        words = base.split()
        for _ in range(1 + i % 4):
            words[rng.randrange(len(words))] = "x"
        texts.append(" ".join(words))
    texts += [f"{prose(rng, 60)}\n  {shared} \n{prose(rng, 9)}" for _ in range(7)]
    texts += [prose(rng, 6000), "ab" * 3000, "é" * 500, prose(rng, 30) + " " + base + " " + prose(rng, 30)]
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "s", "c", "i") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def groups_by_brute_force(rows):
    """(number of shingles, smallest doc_id of the group) of every document, from all pairs."""
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("every_shingle", [False, True])
def test_similar_documents(docs, rows, empty, every_shingle):
    got = shingle_join.similar_documents(docs, every_shingle).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == groups_by_brute_force(rows)
    assert shingle_join.similar_documents(empty, every_shingle).count() == 0


def test_pairs_around_the_threshold_meet_when_every_shingle_is_a_cell(spark):
    """Pairs of texts of 50 to 1,500 words whose similarity lies around the threshold, and a phrase that all share."""
    rng, rows = random.Random(11), []
    phrase = prose(rng, 12)
    for n in (50, 63, 68, 90, 128, 140, 260, 500, 700, 1500):
        for cut in (0.05, 0.09, 0.12, 0.13, 0.14, 0.15):
            words = prose(rng, n).split()
            other = words[:n - round(n * cut)] + prose(rng, round(n * cut)).split()
            rows += [(len(rows), f"{' '.join(words)} {phrase}"), (len(rows) + 1, f"{phrase} {' '.join(other)}")]
    want = groups_by_brute_force(rows)
    assert 20 < sum(i != group for i, (_, group) in want.items()) < 50
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), every_shingle=True).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want


def test_common_lines_go(docs, rows, empty):
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    keep = lambda i, line: len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == i
    cleaned = line_dedup.drop_common_lines(docs, batches=5)
    assert cleaned.columns[:-2] == docs.columns
    got = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert got == {i: text and "\n".join(x for x in text.split("\n") if keep(i, x)) for i, text, *_ in rows}
    assert got != {i: text for i, text, *_ in rows}
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_only_white_space_at_line_ends_is_ignored(spark):
    edge, fed, near = f"f{'a' * 38}f", "b" * 40, "c" * 40
    lines = [edge] * 5 + [fed, f"\f{fed}", f"{fed}\f", fed, fed] + [near, near, near, f"{near}f", f"f{near}"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_common_lines(docs).collect()}
    assert got == {i: "" if i < 10 and i % 5 < 4 else line for i, line in enumerate(lines)}


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_text_goes(docs, rows, empty, crowd, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    seen = Counter(t[i:i + 200] for _, text, *_ in rows for t in [(text or "").encode()] for i in range(len(t) - 199))
    want = {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        gone = {k for j in range(len(raw) - 199) if seen[raw[j:j + 200]] > 1 for k in range(j, j + 200)}
        runs = sum(k - 1 not in gone for k in gone)
        want[i] = (len(raw), len(gone), runs, sha256(bytes(b for k, b in enumerate(raw) if k not in gone)).hexdigest())
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
           for r in repeated_text.remove_repeats(docs).collect()}
    assert got == want
    assert repeated_text.remove_repeats(empty).count() == 0


def test_mixture_meets_its_targets(docs, rows, empty):
    mixed = source_mixing.mix_sources(docs)
    got = mixed.collect()
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in rows]
    assert all(r["size"] == len(WORD.findall(rows[r["doc_id"]][1] or "")) and r["copies"] <= 2 for r in got)
    assert sorted(map(str, got)) == sorted(map(str, source_mixing.mix_sources(docs).collect()))
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert own[0]["target"] <= 2 * own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    taken = source_mixing.take_mixture(docs, mixed)
    assert taken.columns == docs.columns and taken.count() == sum(r["copies"] for r in got)
    assert source_mixing.mix_sources(empty).count() == 0


def test_targets_are_capped_and_reshared():
    sizes = {"a": 10, "b": 100, "c": 100}
    got = source_mixing.share_targets(sizes, {"a": 3.0, "b": 1.0, "c": 2.0}, 1.5, 2.0)
    assert got["a"] == 20 and sum(got.values()) == pytest.approx(315) and got["c"] == pytest.approx(2 * got["b"])


def test_text_signals():
    assert host_quality.text_signals(None) == host_quality.text_signals("") == (0, 0, 0, 0, 0)
    assert host_quality.text_signals("a b c a b c\na # \n\na # \n") == (10, 10, 2, 1, 7)


def test_a_bad_host_takes_its_documents_along(spark, empty):
    good, bad = prose(random.Random(1), 80), "too short"
    docs = spark.createDataFrame([(i, bad if i < 200 and i % 10 else good, "bad" if i < 200 else "good" if i < 400 else None)
                                  for i in range(410)], "doc_id bigint, text string, source string")
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in host_quality.host_quality(docs).collect()}
    assert got == {i: (i < 200 and i % 10 > 0, i >= 200) for i in range(410)}
    assert host_quality.host_quality(empty).count() == 0


def test_token_counts_match_the_tokenizer(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    texts = [t or "" for _, t, *_ in rows] + ["a<|endoftext|>  b \n\n c", "  lead", "don't 12345 ...  "]
    want = [len(e) for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.text_lengths(texts, path) == token_counts.text_lengths(texts, path, batch_bytes=50) == want
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(docs, path).collect()} == dict(enumerate(want[:-3]))


def test_segments_are_maximal():
    rng = random.Random(3)
    for _ in range(50):
        scores = [rng.choice([-1.0, -1.0, 2.0, 3.0]) for _ in range(12)]
        got = toxicity.segments([(i, s) for i, s in enumerate(scores) if s > 0], 1.0)
        best = max((sum(scores[i:j + 1]) for i in range(12) for j in range(i, 12)), default=0)
        assert max((s for *_, s in got), default=0) == max(best, 0)
        assert all(s == sum(scores[a:b + 1]) for a, b, s in got)


def test_toxicity_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = toxicity.train(docs, labels.where(~toxicity.held_out()))
    scored = toxicity.score_toxicity(docs, model).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in scored) >= 0.95 * len(scored)
    assert model.probability(0.0) < 0.5
    nothing = toxicity.train(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs.limit(3), nothing).where("predicted = 1").count() == 0


def test_benchmark_text_is_found_despite_replaced_words(spark, empty):
    rng = random.Random(8)
    item, other = prose(rng, 40), prose(rng, 40)
    edited = item.split()
    edited[9] = edited[23] = "changed"
    texts = [f"{prose(rng, 50)} {item} {prose(rng, 5)}", f"{prose(rng, 3)} {' '.join(edited)}", prose(rng, 200), None, "", item[:30]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "short")], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["matched_words"] for r in decontamination.benchmark_overlaps(docs, items).collect()}
    assert got == {(0, 1): 40, (1, 1): 38}
    assert decontamination.benchmark_overlaps(empty, items).count() == 0
    assert decontamination.benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_short_and_edited_benchmark_items_are_found(spark):
    rng = random.Random(9)
    items, texts, want = {}, [], set()
    for n in (1, 4, 9, 10, 12, 14, 16, 18):
        items[n] = words = [f"w{n}x{i}" for i in range(n)]
        edits = [()] + [(i,) for i in range(n) if n >= 10] + [(1, n - 2), (n // 3, n // 2)] * (n >= 16)
        for edit in edits:
            want.add((len(texts), n))
            texts.append(f"{prose(rng, 9)} {' '.join('changed' if i in edit else w for i, w in enumerate(words))} {prose(rng, 9)}")
    texts += [" ".join(items[9][:8]), " ".join(items[18][:12])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()} == want


def test_personal_data_plain_and_disguised():
    # Addresses and numbers are made up for the test.
    find = lambda text: [(k, text[a:b]) for k, a, b in personal_data.find_spans(text)[1]]
    assert find("mail a.b@c.example, ip 10.0.0.255 or 10.0.0.256") == [("email", "a.b@c.example"), ("ip", "10.0.0.255")]
    assert find("card 4111 1111 1111 1111, call +1 (212) 555-0100.") == [("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    assert find("jo [at] mail [dot] example") == [("email", "jo [at] mail [dot] example")]
    assert find("jo at mail dot example") == [("email", "jo at mail dot example")]
    assert find("jо＠mail.example") == [("email", "jо＠mail.example")]
    assert find("+one two one two five five five zero one zero zero") == [("phone", "+one two one two five five five zero one zero zero")]
    assert find("look at example.com, two or three of four") == [] == find("")


@pytest.mark.parametrize("kind, hidden", [
    # Addresses and numbers are made up for the test.
    ("ip", "192[.]168[.]0[.]1"), ("ip", "192 dot 168 dot 0 dot 1"), ("ip", "192.168 (dot) 0.1"),
    ("ip", "one nine two dot one six eight dot zero dot one"), ("ip", "one zero [dot] 0 [dot] zero [dot] two five"),
    ("phone", "+1 [dot] 212 [dot] 555 [dot] 0100"),
    ("email", "ann [dot] lee [at] mail [dot] example"), ("email", "ann dot b dot lee at mail dot example"),
    ("email", "ann [dot] lee@mail.example"), ("email", "ann[.]lee at mail.example"), ("email", "lee@mail.example [dot] org"),
])
def test_disguised_dots(kind, hidden):
    text = f"so: {hidden}, 3 dot 5"
    plain, found = personal_data.find_spans(text)
    assert set(plain) <= set(found)
    assert [(k, text[a:b]) for k, a, b in found if (k, a, b) not in plain] == [(kind, hidden)]


def test_url_rules(spark):
    urls = ["http://A.net/x", "https://www.example.net/en/1?q#f", "http://example.net", "http://b.org/fr/9", "http://borg/fr/",
            None, "", "no url", "http://x.example.com/de/", "ftp://", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages).collect()}
    assert got == {0: ("a.net", "/x", "net/", "block"), 1: ("www.example.net", "/en/1", "example.net/en/", "allow"),
                   2: ("example.net", "", None, "allow"), 3: ("b.org", "/fr/9", "org/fr/", "allow"), 4: ("borg", "/fr/", None, "allow"),
                   **{i: ("", "", None, "allow") for i in (5, 6, 7, 9)}, 8: ("x.example.com", "/de/", "example.com/de/", "block"),
                   10: ("net", "", None, "allow")}
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_scattered_toxic_words_take_linear_time():
    # Ever lower starts leave every segment on its own, each with all earlier ones above it.
    hits = [(3 * i, 1.0) for i in range(200_000)]
    assert len(toxicity.segments(hits, 1.0)) == len(hits)


def test_plain_address_stays_beside_its_longer_form():
    text = "write to lee@mail.example [dot] org"
    plain, found = personal_data.find_spans(text)
    assert plain == [("email", 9, 25)] and found == [("email", 9, 25), ("email", 9, 35)]


def test_long_white_space_beside_a_disguise():
    text = "jo [at] mail [dot] example" + " " * 1_000_000 + "end"
    assert personal_data.find_spans(text) == ([], [("email", 0, 26)])


def test_a_batch_is_merged_with_the_runs_where_they_lie(spark, docs):
    lines = line_dedup.line_keys(docs, 10)
    with line_dedup.LineRuns(spark, fan_in=2) as runs:
        for batch in range(5):
            runs.add(lines.where(F.col("id") % 5 == batch))
        assert [len(level) for level in runs.levels] == [1, 0, 1]
        stored = [r for run in runs.runs() for r in run.collect()]
        assert len({(r["k1"], r["k2"]) for r in stored}) == len(stored) == lines.select("k1", "k2").distinct().count()
        for joined in (line_dedup._unknown(*runs.runs()), line_dedup._totals(runs.runs()[0].unionAll(runs.runs()[1]))):
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" not in plan, plan
        want = lines.groupBy("k1", "k2").agg(F.countDistinct("id").alias("n"), F.max("id").alias("owner")).where("n >= 3")
        assert sorted(runs.common(3).collect()) == sorted(want.select("k1", "k2", "owner").collect())
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_host_rules_count_against_the_host_only(spark):
    good, symbols = prose(random.Random(1), 80), prose(random.Random(2), 60) + " ####" * 30
    docs = spark.createDataFrame([(i, symbols if i < 100 or i == 250 else good, "junk" if i < 110 else "fine") for i in range(300)],
                                 "doc_id bigint, text string, source string")
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in host_quality.host_quality(docs).collect()}
    assert got == {i: (False, i >= 110) for i in range(300)}


def test_personal_data_of_a_table(spark):
    # Addresses and numbers are made up for the test.
    texts = [None, "", "é a@b.example, 10.0.0.1 and a@b.example", "jo [at] mail [dot] example", "é a@b.example, 10.0.0.1 and a@b.example"]
    docs = spark.createDataFrame([(i % 4, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, spans string, n_ip int")
    digest = lambda spans: sha256(spans.encode()).hexdigest()
    spans = "email:2:13,ip:15:23,email:28:39"
    got = sorted(map(tuple, personal_data.find_personal_data(docs).collect()))
    assert got == sorted([(0, 0, 0, 0, 0, digest(""), ""), (1, 0, 0, 0, 0, digest(""), ""), (2, 2, 1, 0, 0, digest(spans), spans),
                          (3, 0, 0, 0, 0, digest(""), "email:0:26"), (0, 2, 1, 0, 0, digest(spans), spans)])
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_nested_url_rules_match_brute_force_over_many_partitions(spark):
    rng = random.Random(6)
    host = lambda: ".".join(rng.choice(["a", "b", "a-b", "ab"]) for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choice(["x/", "y/", "x"]) for _ in range(rng.randint(0, 3)))
    rules = {(host(), path()): rng.choice(["allow", "block"]) for _ in range(40)}
    urls = [(host(), path()) for _ in range(600)]
    pages = spark.createDataFrame([(i, f"http://{h}{p}", "h") for i, (h, p) in enumerate(urls)], "page_id bigint, url string, host string")
    want = {}
    for i, (h, p) in enumerate(urls):
        fits = [(len(rh + rp), rh + rp, v) for (rh, rp), v in rules.items() if f".{h}".endswith(f".{rh}") and p.startswith(rp)]
        want[i] = {f[1:] for f in fits if f[0] == max(fits)[0]} or {(None, "allow")}
    got = url_rules.judge_urls(pages, [(h, p, v) for (h, p), v in rules.items()]).collect()
    assert len(got) == len(urls)
    assert all((r["rule"], r["verdict"]) in want[r["page_id"]] for r in got)
