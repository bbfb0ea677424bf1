"""Test text model requests and response parsing. All prompts and responses are synthetic."""

import json
import time
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.models.generation import (
    GenerationConfig,
    TextModel,
    register_model,
    with_replies,
)
from tillhouse.models.replies import with_reply_text
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.queries import assistant
from tillhouse.sources.dataset import Dataset

REASONING_BLOCK = (
    '{"type": "reasoning", "summary": [{"type": "summary_text", "text": "hidden"}]}'
)

# Several of these responses are deliberately truncated or malformed.
EXTRACTION_CASES = {
    None: "",
    " \n\t": "",
    "\n Plain é \x0b": "Plain é",
    f'[{REASONING_BLOCK}, {{"type": "text", "text": " One "}}]': "One",
    '[" a ", null, 7, ["nested"], {"text": 5}, {"text": " "}, {"text": "b\\u00e9"}]': "a\n\nbé",
    '["{\\"text\\": \\"kept as it is\\"}"]': '{"text": "kept as it is"}',
    '{"text": " t ", "content": "c"}': "t",
    '{"text": " ", "content": " c "}': "c",
    '{"text": 1, "content": "c"}': "c",
    '{"text": "first", "text": "last"}': "last",
    '[{"type" :\n"text", "text": " a\\n\\"b\\" "}, {"type": "text", "text": "cut o': ' a\n"b" ',
    '[{"type":"text","text":" x "}] and more': " x ",
    '[{"type":"text","text":" x "}], ["y"]': " x ",
    'Note {"type":"text","text":"inside"} prose': "inside",
    '[{"type":"text","text":"' + "long \\t" * 20_000 + '"}, ': "long \t" * 20_000,
}
PASSTHROUGH_CASES = [
    f"[{REASONING_BLOCK}]",
    "[]",
    "42",
    '"quoted"',
    '{"content": [{"type":"text","text":"nested"}]}',
    '[{"text":"wrong order","type":"text"}',
    "['single quotes']",
    '["a"]] trailing',
    '[{"type": "text", "text": "cut o',
]


def test_extracts_response_text(spark):
    cases = EXTRACTION_CASES | {response: response for response in PASSTHROUGH_CASES}
    responses_df = create_local_dataframe(
        spark, [(response,) for response in cases], "raw string"
    ).repartition(2)
    assert (
        dict(collect_sorted_tuples(with_reply_text(responses_df, "raw", "text")))
        == cases
    )


def test_stored_response_extraction_matches_python_json_parser(spark, data_dirs):
    def parse_text_parts(raw):
        try:
            content = json.loads(raw)
        except ValueError:
            return None
        if isinstance(content, dict):
            return [content.get("text", "").strip() or content.get("content")]
        return [
            block.get("text") if isinstance(block, dict) else block for block in content
        ]

    extracted = dict(
        collect_sorted_tuples(
            assistant.extract_response_text(spark, data_dirs["medium"])
        )
    )
    for response in collect_dicts(
        Dataset(spark, data_dirs["medium"]).read("model_responses")
    ):
        raw, text = (response["raw_content"] or "").strip(), extracted[
            response["response_id"]
        ]
        if (parts := parse_text_parts(raw)) is None:
            json_encodings = (json.dumps(text), json.dumps(text, ensure_ascii=False))
            assert text == raw or any(encoded in raw for encoded in json_encodings)
        else:
            non_empty_parts = [
                part.strip() for part in parts if isinstance(part, str) and part.strip()
            ]
            assert text == ("\n\n".join(non_empty_parts) or raw)


def test_each_prompt_is_sent_once_across_multiple_actions(spark, data_dirs):
    request_count = spark.sparkContext.accumulator(0)

    def complete(prompt, temperature, max_tokens):
        request_count.add(1)
        return {"content": f"{temperature}/{max_tokens}"}

    model = TextModel(complete, pause_seconds=0)
    responses_df = assistant.batch_text_generation(
        spark, data_dirs["awkward"], model=model, sampling=GenerationConfig(0.5, 9)
    )
    assert set(collect_sorted_tuples(responses_df, "response_text")) == {("0.5/9",)}
    assert responses_df.count() == request_count.value == 60


def test_restart_requests_only_missing_responses(spark, data_dirs, warehouse, tmp_path):
    request_log = tmp_path / "requests"

    def run_generation(response, max_requests=1_000):
        def complete(prompt, temperature, max_tokens):
            if request_log.stat().st_size >= max_requests:
                raise ConnectionError("quota used up")
            with request_log.open("a") as file:
                file.write(".")
            return response

        request_log.write_text("")
        model = TextModel(
            complete, 0, max_concurrency=32, attempts=1, requests_per_batch=15
        )
        responses_df = assistant.batch_text_generation(
            spark, data_dirs["awkward"], warehouse, model
        )
        return (
            Counter(
                text for (text,) in collect_sorted_tuples(responses_df, "response_text")
            ),
            request_log.stat().st_size,
        )

    assert run_generation("first") == ({"first": 60}, 60)
    with pytest.raises(Exception, match="quota"):
        run_generation("second", max_requests=40)
    assert set(
        collect_sorted_tuples(warehouse.read("note_replies"), "response_text")
    ) == {("first",)}
    response_counts, request_count = run_generation("third")
    assert (
        response_counts["second"] >= 15
        and response_counts["third"] == request_count == 60 - response_counts["second"]
    )


def test_null_prompt_skips_request(spark):
    model = TextModel.in_process(lambda prompt, temperature, max_tokens: prompt.upper())
    prompts_df = create_local_dataframe(spark, [("a",), (None,)], "prompt string")
    responses_df = with_replies(
        prompts_df, col("prompt"), model, GenerationConfig(0, 1), "reply"
    )
    assert collect_sorted_tuples(responses_df) == [(None, ""), ("a", "A")]


def test_registered_model_is_callable_from_sql(spark):
    model = TextModel.in_process(lambda prompt, temperature, max_tokens: prompt[::-1])
    register_model(spark, "mirror", model, GenerationConfig(0, 1))
    assert spark.sql("SELECT mirror('abc')").first()[0] == "cba"


def test_requests_are_throttled_and_retried(monkeypatch):
    delays, outcomes = [], [ConnectionError(), "fine"]
    monkeypatch.setattr(time, "sleep", delays.append)

    def complete(prompt, temperature, max_tokens):
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    assert (
        TextModel(complete, pause_seconds=0.5).ask("a", GenerationConfig(0, 1))
        == "fine"
    )
    assert delays == [2.0, 0.5]

    outcomes += [ConnectionError(), TimeoutError()]
    with pytest.raises(TimeoutError):
        TextModel(complete, attempts=2).ask("a", GenerationConfig(0, 1))
