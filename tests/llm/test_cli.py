"""End-to-end tests for the corpus CLI commands. All texts, chat turns and the password are synthetic."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from rentspark.llm.bpe import resolve_tokenizer_path
from rentspark.llm.chat import parse_messages
from rentspark.llm.cli import COMMANDS, main
from rentspark.llm.jobs import PACKING_TOKENIZER
from tests.llm.support import make_documents_df, generate_text, collect_tuples

TEXTS = {
    1: generate_text(1, 80),
    2: generate_text(1, 80),
    3: f"{generate_text(3, 80)} password=letmein99",
    4: "#" * 300,
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("commands") / "documents")
    make_documents_df(spark, list(TEXTS.items())).withColumn(
        "source", lit("web")
    ).coalesce(1).write.parquet(path)
    return path


@pytest.fixture
def run(spark, corpus, tmp_path):
    def run_command(name, *options, input_path=corpus):
        main(
            [
                name,
                "--input",
                str(input_path),
                "--output",
                str(tmp_path / name),
                *map(str, options),
            ]
        )
        return spark.read.parquet(str(tmp_path / name))

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--output" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "kept"), [("drop-copies", [2, 3, 4]), ("drop-near-copies", [1, 3, 4])]
)
def test_removes_duplicates(run, name, kept):
    assert collect_tuples(run(name), "doc_id", "text") == [
        (doc_id, TEXTS[doc_id]) for doc_id in kept
    ]


def test_text_cleaning_commands_respect_options(run):
    assert dict(
        collect_tuples(run("cut-repeats", "--min-bytes", 100), "doc_id", "text")
    ) == TEXTS | {2: ""}
    masked_texts = TEXTS | {3: TEXTS[3].replace("letmein99", "*")}
    assert (
        dict(collect_tuples(run("mask-secrets", "--mask", "*"), "doc_id", "text"))
        == masked_texts
    )


def test_quality_filter_trains_on_given_examples_and_labels(
    spark, run, corpus, tmp_path
):
    spark.createDataFrame(
        [(1, 1), (3, 1), (4, 0)], "doc_id bigint, quality int"
    ).write.parquet(f"{tmp_path}/labels")
    filtered_df = run(
        "filter-quality", "--examples", corpus, "--labels", tmp_path / "labels"
    )
    assert collect_tuples(filtered_df, "doc_id") == [(1,), (2,), (3,)]


def test_identical_texts_have_identical_digests(run, corpus):
    digests = dict(
        collect_tuples(run("digest", "--ranked-by", corpus), "doc_id", "digest")
    )
    assert digests[1] == digests[2] != digests[3]


def test_encode_decode_round_trips_and_pack_keeps_all_tokens(run, tmp_path):
    tokenizer_args = ("--tokenizer", resolve_tokenizer_path(PACKING_TOKENIZER))
    num_tokens = sum(
        len(row.ids) + 1 for row in run("encode", *tokenizer_args).collect()
    )
    assert (
        dict(
            collect_tuples(
                run("decode", *tokenizer_args, input_path=tmp_path / "encode"),
                "doc_id",
                "text",
            )
        )
        == TEXTS
    )
    sequences = (
        run("pack", *tokenizer_args, "--end-id", 1, "--sequence-tokens", 100)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.n_tokens for row in sequences] == [
        min(100, num_tokens - offset) for offset in range(0, num_tokens, 100)
    ]


def test_formats_completed_chat_turns(spark, run, tmp_path):
    spark.createDataFrame(
        [(1, 0, "user", "hi")], ["conv_id", "turn", "role", "text"]
    ).write.parquet(f"{tmp_path}/log")
    assert parse_messages(
        run("format-chats", input_path=tmp_path / "log").first().text
    ) == [("user", "hi")]


def test_shard_writes_partitions_and_does_not_overwrite_existing_output(run, tmp_path):
    assert run("shard", "--shards", 2).count() == len(TEXTS)
    with pytest.raises(AnalysisException, match="already exists"):
        run("shard", "--shards", 1)
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shard/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
