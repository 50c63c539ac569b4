import numpy as np

import corpus_pipeline
from pulselake.llm.bpe import encode
from tests.comparing import assert_same_rows
from tests.llm.corpora import Doc, make_corpus_df, apply_random_edits, random_text


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {doc_id: random_text(doc_id, 200) for doc_id in range(12)}
    passage = random_text(50, 70)
    texts = {
        doc_id: f"Subscribe now\n{text}" for doc_id, text in clean_texts.items()
    } | {
        20: "too short",
        21: clean_texts[0].upper().replace("É", "é"),
        22: apply_random_edits(clean_texts[1], 0, 2),
        23: f"{random_text(23, 100)} {passage}",
        24: f"{passage} {random_text(24, 100)}",
        25: passage,
    }
    docs = make_corpus_df(
        spark, [Doc(doc_id, text, n_chars=len(text)) for doc_id, text in texts.items()]
    )

    def exclude_doc(doc_id: int) -> dict[int, str]:
        return {key: text for key, text in texts.items() if key != doc_id}

    expected_by_stage = [
        texts := exclude_doc(20) | clean_texts,
        texts := exclude_doc(0),
        texts := exclude_doc(22),
        exclude_doc(25) | {24: random_text(24, 100)},
    ]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected_texts in zip(
        filter_stages, expected_by_stage, strict=True
    ):
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert_same_rows(
            docs,
            [
                Doc(doc_id, text, n_chars=len(text))
                for doc_id, text in expected_texts.items()
            ],
        )

    packed = b"".join(
        segment.ids
        for segment in pack(spark, docs, "").orderBy("sequence_id", "offset").collect()
    )
    encoded = encode(docs).orderBy("doc_id").collect()
    assert np.frombuffer(packed, "<u4").tolist() == [
        token for row in encoded for token in [*row.token_ids, 2]
    ]
