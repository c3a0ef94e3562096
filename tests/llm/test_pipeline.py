"""Pipeline tests on a synthetic corpus with low-quality, duplicate and contaminated documents."""

from collections import Counter
from string import ascii_uppercase
from zlib import crc32

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import data_dir
from watchglass.llm import decontamination
from watchglass.llm.tables import NUM_FOLDS, read_documents

BENCHMARK_ITEM = generate_text("item", 25)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 150 + doc_id), "aa", "big" if doc_id % 8 else None)
    for doc_id in range(40)
]
LOW_QUALITY_DOCS = [
    (doc_id, "BUY!!! " * doc_id, "aa", "big") for doc_id in range(100, 115)
]
UNREADABLE_DOCS = [
    (200, None, "aa", "big"),
    (201, "", None, None),
    (202, generate_text("foreign", 150, "cc"), None, "big"),
]
FOREIGN_LANGUAGE_DOCS = [
    (
        210,
        "La città si sveglia lentamente mentre i negozi aprono le porte e i primi clienti entrano.",
        None,
        "big",
    ),
    (
        211,
        "De stad wordt langzaam wakker terwijl de winkels hun deuren openen voor de klanten.",
        None,
        "big",
    ),
    (
        212,
        "Kaupunki herää hitaasti kun kaupat avaavat ovensa ja asiakkaat tulevat ostamaan leipää.",
        None,
        "big",
    ),
    (
        213,
        "Kota ini bangun perlahan ketika toko membuka pintu dan para pembeli pertama datang.",
        None,
        "big",
    ),
    (
        214,
        "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt.",
        None,
        "big",
    ),
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[1][1].replace(" ", "  ", 1), "aa", "big"),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOCS = [
    (
        400,
        f"{generate_text('start', 70)} {BENCHMARK_ITEM} {generate_text('end', 70)}",
        "aa",
        "big",
    )
]
NULL_ID_DOCS = [
    (None, generate_text(seed, 170), None, None) for seed in ("one", "another")
]
LONG_DOCS = [(500, generate_text("long", 100_000), None, "long")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (row[0], int(row not in LOW_QUALITY_DOCS))
        for row in CLEAN_DOCS + LOW_QUALITY_DOCS + LONG_DOCS
    ]
    tables = {
        "documents": with_conflicting_columns(
            table(
                spark,
                DOCUMENTS_SCHEMA,
                CLEAN_DOCS
                + LOW_QUALITY_DOCS
                + UNREADABLE_DOCS
                + DUPLICATE_DOCS
                + CONTAMINATED_DOCS
                + LONG_DOCS,
            )
        ),
        "labels": table(spark, "doc_id long, quality int", labels),
        "benchmark": table(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.mark.parametrize(
    "stage, going, staying",
    [
        (corpus_pipeline.keep_good_quality, LOW_QUALITY_DOCS, DUPLICATE_DOCS),
        (
            corpus_pipeline.keep_known_languages,
            UNREADABLE_DOCS + FOREIGN_LANGUAGE_DOCS,
            DUPLICATE_DOCS,
        ),
        (
            corpus_pipeline.drop_near_duplicates,
            DUPLICATE_DOCS + UNREADABLE_DOCS[1:2],
            UNREADABLE_DOCS[:1],
        ),
        (
            corpus_pipeline.drop_benchmark_leaks,
            [*CONTAMINATED_DOCS, *CONTAMINATED_DOCS, (None, *CONTAMINATED_DOCS[0][1:])],
            DUPLICATE_DOCS + UNREADABLE_DOCS,
        ),
    ],
)
def test_stage_drops_only_targeted_documents(spark, folder, stage, going, staying):
    docs = with_conflicting_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            going + CLEAN_DOCS + NULL_ID_DOCS + LONG_DOCS + staying,
        )
    )
    filtered_df = stage(spark, docs, folder)
    assert filtered_df.columns == docs.columns
    assert Counter(tuple(row)[:4] for row in filtered_df.collect()) == Counter(
        CLEAN_DOCS + NULL_ID_DOCS + LONG_DOCS + staying
    )


def test_language_stage_drops_unknown_latin_script_languages_and_keeps_known_ones(
    spark, folder
):
    known_df = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select(
        "doc_id", "text", "lang", "source"
    )
    docs = known_df.union(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [(-doc_id, *rest) for doc_id, *rest in FOREIGN_LANGUAGE_DOCS],
        )
    )
    retained_ids = [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, folder)
        .select("doc_id")
        .collect()
    ]
    assert min(retained_ids) >= 0 and len(retained_ids) >= 0.99 * known_df.count()


def test_language_stage_trains_on_all_non_held_out_documents(spark, folder):
    common_rows = [(doc_id, generate_text(doc_id, 20), "aa") for doc_id in range(5000)]
    # Each text repeats a letter found in no other document, so it is retained only if it was in the training set.
    rare_rows = [
        (doc_id, letter * 200, "aa")
        for doc_id, letter in enumerate(ascii_uppercase, 5000)
    ]
    rare_train_rows = [
        row for row in rare_rows if crc32(str(row[0]).encode()) % NUM_FOLDS
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, table(spark, DOCUMENTS_SCHEMA, common_rows + rare_rows), folder
    )
    assert 0 < len(rare_train_rows) < len(rare_rows)
    assert (
        sorted(row[:3] for row in filtered_df.collect())
        == common_rows + rare_train_rows
    )


def test_quality_stage_treats_null_and_empty_texts_the_same(spark, folder):
    filtered_df = corpus_pipeline.keep_good_quality(
        spark,
        table(
            spark, DOCUMENTS_SCHEMA, CLEAN_DOCS + LOW_QUALITY_DOCS + UNREADABLE_DOCS[:2]
        ),
        folder,
    )
    assert {row.doc_id for row in filtered_df.collect()} - {
        row[0] for row in CLEAN_DOCS
    } in (set(), {200, 201})


def test_decontamination_stage_trains_on_all_documents(spark, folder, monkeypatch):
    training_texts = Counter()
    original_fit = decontamination.fit_latent_space

    def fit_spy(texts, *args, **kwargs):
        training_texts.update(row.text for row in texts.collect())
        return original_fit(texts, *args, **kwargs)

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_spy)
    clean_rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(1000, 2000)]
    filtered_df = corpus_pipeline.drop_benchmark_leaks(
        spark, table(spark, DOCUMENTS_SCHEMA, clean_rows + CONTAMINATED_DOCS), folder
    )
    assert sorted(row[:2] for row in filtered_df.collect()) == clean_rows
    assert training_texts == Counter(
        [BENCHMARK_ITEM, *(row[1] for row in clean_rows + CONTAMINATED_DOCS)]
    )


def test_mix_stage_upsamples_rows_at_most_three_times_and_drops_empty_texts(
    spark, folder
):
    rows = CLEAN_DOCS + NULL_ID_DOCS + LONG_DOCS + UNREADABLE_DOCS[:2]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows + CLEAN_DOCS[:1])
    )
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs, folder)
    assert mixed_df.columns == docs.columns
    expected = dict.fromkeys(CLEAN_DOCS + NULL_ID_DOCS, 3) | {
        CLEAN_DOCS[0]: 6,
        LONG_DOCS[0]: 1,
    }
    assert Counter(tuple(row)[:4] for row in mixed_df.collect()) == expected


def test_language_stage_without_labels_drops_only_texts_with_no_letters(spark, folder):
    docs = table(spark, DOCUMENTS_SCHEMA, [(0, "words"), (1, "123"), (2, None)])
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()
    ] == [0]


def test_full_pipeline_mixes_only_clean_documents(spark, folder):
    mixed_df = corpus_pipeline.run(spark, folder)
    copies = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert mixed_df.columns == read_documents(spark, folder).columns
    assert copies == {row[0]: 3 for row in CLEAN_DOCS} | {500: 1}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_table(spark, folder, stage):
    empty_df = table(spark, DOCUMENTS_SCHEMA, [])
    result = stage(spark, empty_df, folder)
    assert result.columns == empty_df.columns and result.collect() == []
