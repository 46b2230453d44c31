"""What the reports return for small tables, against plain Python, and the corpus pipeline on odd rows.
All texts, addresses and keys are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from starlathe.llm import reports

WORDS = ["harbour", "evening", "fog", "lamp", "stone", "river", "Bread", "window", "seven", "quiet", "morning", "rope", "été", "straße"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_texts() -> list[str | None]:
    choice = random.Random(7)
    texts = [" ".join(choice.choices(WORDS, k=choice.randint(5, 120))) for _ in range(160)]
    texts[20:40] = [f"{texts[20]} {n}" for n in range(20)]  # near copies
    texts[40:45] = [texts[40].replace(" ", "\n")] * 3 + [texts[40]] * 2  # equal but for white space
    texts[50] = "write to a.b@mail.example.com or 10.0.0.1, call +1 (555) 010-9999, pay 4242 4242 4242 4242"
    texts[51] = "Under the MIT-License. Apache license, version 2"
    return [*texts, None, "", " \n", "one two", "long " * 20_000]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {3 * i: t for i, t in enumerate(made_texts())}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", None, len(t) if t else None) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(n % 4 > 0), int(n % 5 == 0)) for n, i in enumerate(texts)] + [(None, 1, 0), (10**9, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(frame, columns: str) -> dict[int, tuple]:
    """The rows by document, which must be one for each; ``columns`` must be there in this order."""
    names = columns.split()
    assert frame.columns[:len(names) + 1] == ["doc_id", *names]
    rows = frame.collect()
    found = {r.doc_id: tuple(r[n] for n in names) for r in rows}
    assert len(found) == len(rows)
    return found


def test_piece_encoding(spark, tables, texts, tokenizer_dir):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    ids = {i: library.encode(t or "") for i, t in texts.items()}
    want = {i: (len(x), sha(",".join(map(str, x))), sha(library.decode(x) if x else "")) for i, x in ids.items()}
    assert by_id(reports.piece_encoding(spark, tables, tokenizer_dir), "n_tokens ids_sha256 decoded_sha256") == want


def test_near_copy_groups(spark, tables, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(4, len(words))
        sets[i] = {tuple(words[j:j + size]) for j in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert len(set(group.values())) < len(texts) - 15
    assert by_id(reports.near_copy_groups(spark, tables), "n_shingles component_id") == {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("report,parts,held,least", [(reports.toxicity_scores, 3, 1, 0.7), (reports.quality_scores, 5, 0, 0.3)])
def test_scores_and_held_out_documents(spark, tables, texts, report, parts, held, least):
    found = by_id(report(spark, tables), "held_out score predicted")
    assert found.keys() == texts.keys()
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(i).encode()) % parts == held)
        assert 0 <= score <= 1 and predicted == int(score >= least)


def test_packed_sequences(spark, tables, texts, tokenizer_dir):
    library = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    pieces = reports.packed_sequences(spark, tables, tokenizer_dir).collect()
    ends, used = dict.fromkeys(ids, 0), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert p.start == ends[p.doc_id] and p.length == len(part) > 0 and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        ends[p.doc_id] += p.length
    assert ends == {i: len(x) for i, x in ids.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert max(used.values()) <= 2048 and len(used) <= sum(used.values()) // 2048 + 1


def test_licenses(spark, tables, texts):
    found = by_id(reports.licenses(spark, tables), "n_words n_base first_word last_word base_labels labels score")
    assert found.keys() == texts.keys()
    assert found[3 * 51][:6] == (8, 2, 0, 4, "apache-2,mit", "apache-2,mit")
    assert found[3 * 160] == found[3 * 161] == (0, 0, None, None, "", "", 0.0)


def test_personal_data_spans(spark, tables, texts):
    found = by_id(reports.personal_data_spans(spark, tables), "n_email n_ip n_card n_phone base_sha256 spans")
    text = texts[3 * 50]
    values = {"email": "a.b@mail.example.com", "ip": "10.0.0.1", "phone": "+1 (555) 010-9999", "card": "4242 4242 4242 4242"}
    places = ",".join(f"{kind}:{text.index(v)}:{text.index(v) + len(v)}" for kind, v in values.items())
    assert found.pop(3 * 50) == (1, 1, 1, 1, sha(places), places)
    assert found.keys() == texts.keys() - {3 * 50} and set(found.values()) == {(0, 0, 0, 0, sha(""), "")}


def test_exact_copies(spark, tables, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    same = {t: [i for i in plain if plain[i] == t] for t in plain.values()}
    want = {i: (same[t][0], len(same[t]), same[t][0] == i, sha(t)) for i, t in plain.items()}
    assert by_id(reports.exact_copies(spark, tables), "keep_id group_size kept text_sha256") == want


def test_vector_reports(spark, tmp_path):
    x = np.random.default_rng(5).normal(size=(300, 16)).astype(np.float32)
    x[7] = x[8]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(300, None, 0), (350, [float("nan")] * 16, 0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    steps = np.floor(256 * x.astype(float))
    for report, v, every, k in ((reports.largest_inner_products, steps, 50, 5), (reports.nearest_vectors, x.astype(float), 20, 20)):
        found = report(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
        want = []
        for q in range(0, 300, every):
            scores = v @ v[q]
            near = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:k]
            want += [(q, rank, i, pytest.approx(scores[i])) for rank, i in enumerate(near, 1)]
        assert [tuple(r) for r in sorted(found)] == want


def test_pipeline_on_odd_rows(spark, tables, texts, tokenizer_dir):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    columns = documents.columns
    documents = documents.union(documents.where("doc_id < 30")).union(spark.createDataFrame([(None, "no id " * 9, None, None, None)], documents.schema))
    for rows in (documents, documents.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, tables)
            assert kept.columns == columns, name
            assert kept.count() <= rows.count(), name
        assert corpus_pipeline.STAGES[-1][1](spark, rows.where("doc_id is not null"), tables).columns[0] == "doc_id"
    near = corpus_pipeline.keep_one_of_near_copies(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)
    assert {r.doc_id for r in near.where("doc_id between 60 and 117").collect()} <= {60, *range(60, 118, 3)}
