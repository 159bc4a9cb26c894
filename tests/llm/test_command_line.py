"""Tests for running text queries from the command line."""

from skyledger.llm.__main__ import main
from tests.llm.corpus import documents


def test_writes_named_query_result_to_output_directory(spark, tmp_path):
    documents(spark, [(1, "one"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["document_shards", "--data", str(tmp_path), "--output", f"{tmp_path}/listed"])
    assert sorted(spark.read.parquet(f"{tmp_path}/listed").collect()) == [
        (1, 1, "", 3),
        (2, 1, "", 0),
    ]


def test_writes_conversations_with_loss_masks(spark, tmp_path):
    # These turns are synthetic test data.
    turns = [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")]
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    main(["chat_transcripts", "--data", str(tmp_path), "--output", f"{tmp_path}/chats"])
    output_df = spark.read.parquet(f"{tmp_path}/chats").select(
        "formatted", "loss_spans"
    )
    assert output_df.collect() == [("<s>[INST]Hi[/INST][REPLY]Hello</s>", [(25, 30)])]
