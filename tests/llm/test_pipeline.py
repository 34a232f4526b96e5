from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from tokenizers import Tokenizer

from .conftest import prose


def test_pipeline_drops_copies_and_keeps_clean_texts(spark, make, vocabulary, tmp_path):
    """Near copies and repeated passages go, the rest is packed without losing an id of the mix."""
    passage = prose(900, 60)
    texts = [prose(i, 150) for i in range(60)]
    texts += [texts[3], f"{texts[4]} end", f"{prose(80, 90)}\n{passage}", f"{prose(81, 90)}\n{passage}\n{prose(82, 30)}", None, ""]
    docs = make(texts, sources=("a", "b"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} >= set(range(60))
    single = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    assert {r.doc_id for r in single.collect()} == set(range(len(texts))) - {60, 61, 65}

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decoded, pieces = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), defaultdict(list)
    for r in found:
        assert r.length & (r.length - 1) == 0 and r.length <= 1024 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append(r)
    assert len({r.sequence_id for r in found}) == len(found)
    assert not {60, 61} & set(pieces) and len(set(range(60)) & set(pieces)) > 50
    whole = [r for r in found if r.start == 0]
    text = decoded.decode([int.from_bytes(whole[0].ids[i:i + 4], "little") for i in range(0, len(whole[0].ids), 4)])
    assert text.split()[1] in texts[whole[0].doc_id]
