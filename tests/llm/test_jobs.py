"""The jobs over whole tables, each against plain Python on a folder of small made-up tables."""

import base64
import hashlib
import math
import re
from collections import Counter
from itertools import combinations
from zlib import crc32

import pytest
import xxhash

from starload.llm import jobs

WORDS = "[^\x20\x09-\x0d]+"
PASSAGE = " ".join(f"passage{i}" for i in range(60))


@pytest.fixture(scope="module")
def texts(odd_texts):
    """Invented documents: odd texts, copies, near copies and a passage that several share."""
    long = " ".join(f"word{i * i % 97}" for i in range(400))
    made_up = [long, long, long + " more", long.upper(), f"Before. {PASSAGE} after", f"{PASSAGE}\nother words here", f"x{PASSAGE}", PASSAGE * 2]
    return dict(enumerate([*odd_texts, *made_up, *[f"plain words of document {i} in English $5 | home" for i in range(30)]]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, [None, "en", "de"][i % 3], [None, "s1", "s2", "s3"][i % 4], None) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    pages = [(i, f"http://site.example/{i}", t) for i, t in texts.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    spark.createDataFrame(benchmark(), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in texts if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def benchmark():
    return [("b1", " ".join(PASSAGE.split()[5:25])), ("b2", "Words, HERE again"), ("b3", None), ("b4", " ... "), ("b10", PASSAGE)]


def rows(job, spark, folder, *columns):
    found = [r.asDict() for r in job(spark, folder).collect()]
    key = "page_id" if "page_id" in found[0] else "doc_id"
    assert len({r[key] for r in found}) == len(found)
    return {r[key]: tuple(r[c] for c in columns) for r in found}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_archived_pages(spark, folder, texts):
    first, want = {}, {}
    for i, t in texts.items():
        data = (t or "").encode()
        response = first.setdefault(data, i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[i] = (len(data), digest, "response" if response == i else "revisit", None if response == i else response)
    assert rows(jobs.archived_pages, spark, folder, "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_near_duplicates(spark, folder, texts):
    prints = {}
    for i, t in texts.items():
        words = re.findall(WORDS, lower(t))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in combinations(texts, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert rows(jobs.near_duplicates, spark, folder, "fingerprint", "component_id") == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_text_scores(spark, folder, texts):
    tokens = {i: [*re.findall(WORDS, lower(t)), "\n"] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if crc32(str(i).encode()) % 10 for w in ws)
    total = sum(counts.values())
    got = rows(jobs.text_scores, spark, folder, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        held_out, *exact, base_score, score = got[i]
        assert (held_out, exact) == (crc32(str(i).encode()) % 10 == 0, [len(ws), sum(w in counts for w in ws), total])
        assert math.isclose(base_score, base, rel_tol=1e-6) and -math.inf < score < 0


def test_benchmark_overlap(spark, folder, texts):
    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))

    want = {}
    for i, t in texts.items():
        own, hit, items = words(t), set(), []
        for item, text in benchmark():
            asked = words(text)
            windows = {tuple(asked[k : k + 10]) for k in range(max(1, len(asked) - 9))} if asked else set()
            n = min(10, len(asked))
            at = [k for k in range(len(own) - n + 1) if tuple(own[k : k + n]) in windows]
            hit.update(k + j for k in at for j in range(n))
            items += [item] if at else []
        want[i] = (len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert rows(jobs.benchmark_overlap, spark, folder, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_quality_rules(spark, folder, texts):
    got = rows(jobs.quality_rules, spark, folder, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, t in texts.items():
        ws, lines = re.findall(WORDS, t or ""), [x for x in (t or "").split("\n") if re.search(WORDS, x)]
        windows = Counter(tuple(ws[k : k + 5]) for k in range(len(ws) - 4))
        repeated = {k + j for k in range(len(ws) - 4) if windows[tuple(ws[k : k + 5])] > 1 for j in range(5)}
        failed = len(ws) < 10 or 100 * len(repeated) > 20 * len(ws)
        # No line stands in more than 20 texts of a source here, so nothing else is rejected.
        assert got[i] == (
            len(ws), sum(map(len, ws)), len(re.findall("[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated), failed, not failed)


def test_source_mix(spark, folder, texts):
    sizes = {i: len(re.findall(WORDS, t or "")) for i, t in texts.items()}
    got = rows(jobs.source_mix, spark, folder, "size", "source_size", "target", "taken")
    for i, (size, source_size, target, taken) in got.items():
        assert size == sizes[i] and source_size == sum(s for j, s in sizes.items() if j % 4 == i % 4)
        assert taken in (0, size, 2 * size) and target <= 2 * source_size + 1e-6
    assert math.isclose(sum({i % 4: r[2] for i, r in got.items()}.values()), 1.5 * sum(sizes.values()))


def test_document_shards(spark, folder, texts):
    got = rows(jobs.document_shards, spark, folder, "size", "text_crc32", "shard", "slot")
    slots = {}
    for i, (size, crc, shard, slot) in got.items():
        data = (texts[i] or "").encode()
        assert (size, crc) == (len(data) + 16, crc32(data)) and 0 <= shard < 40
        slots.setdefault(shard, []).append(slot)
    assert len(got) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_removed_repeats(spark, folder, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    strings = Counter(d[k : k + 200] for d in data.values() for k in range(len(d) - 199))
    want = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - 199):
            if strings[d[k : k + 200]] > 1:
                gone[k : k + 200] = b"\x01" * 200
        kept = bytes(b for b, g in zip(d, gone) if not g)
        want[i] = (len(d), sum(gone), len(re.findall(b"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    assert rows(jobs.without_repeats, spark, folder, "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_languages_and_toxicity_keep_their_folds(spark, folder, texts):
    languages = rows(jobs.document_languages, spark, folder, "held_out", "lang_pred", "score")
    toxic = rows(jobs.document_toxicity, spark, folder, "held_out", "predicted", "score")
    for i, t in texts.items():
        held_out = crc32(str(i).encode()) % 5 == 0
        assert languages[i][0] == toxic[i][0] == held_out and 0 <= languages[i][2] <= 1 and 0 <= toxic[i][2] <= 1
        assert (languages[i][1] == "und") == (not any(map(str.isalpha, t or "")))
        assert languages[i][1] in ("und", "en", "de") and toxic[i][1] == (toxic[i][2] >= 0.5)
