"""Check which prompts are sent to the model and how often. Texts, keys and replies are synthetic."""

import io
import json
import urllib.error
from dataclasses import replace
from functools import partial

import pytest
from casemart.replies import drafting
from casemart.replies.bulk import draft_open_replies
from casemart.replies.corpus import reply_corpus_scan
from casemart.replies.drafting import NOT_FOUND, draft_informal_replies, draft_replies
from casemart.replies.generation import (
    CALLS_PER_TASK_CONFIG_KEY,
    PromptTemplate,
    with_replies,
)
from casemart.replies.models import ChatEndpoint, LengthLimitedModel, echo_model
from casemart.session import settings
from casemart.warehouse.layouts import DIM_COMPLAINTS
from tests.support import (
    at,
    record_model_calls,
    collect_sorted_rows,
    write_source_tables,
)

MINIMAL_TEMPLATE = PromptTemplate("<", ">")


def requests(*complaint_ids: str | None) -> list[dict]:
    return [
        {"request_id": index, "id_complaint": complaint_id}
        for index, complaint_id in enumerate(complaint_ids)
    ]


def test_model_is_called_once_per_matched_complaint(spark, tmp_path):
    changes = [
        {
            "change_id": 1,
            "id": "a",
            "description": "first",
            "updated_at": at("2024-05-01"),
        },
        {"change_id": 2, "id": "C-a", "description": "newest"},
        {"change_id": 3, "id": "C-empty", "description": ""},
        {
            "change_id": 4,
            "id": "C-old",
            "description": "old",
            "updated_at": at("2024-04-16"),
        },
        {"change_id": 5, "id": "C-unasked", "description": "unasked"},
    ]
    reply_requests = requests("C-a", "C-a", "a", "C-empty", "C-old", None) * 2
    source_dir = write_source_tables(
        tmp_path, complaint_changes=changes, reply_requests=reply_requests
    )
    model, get_calls = record_model_calls(echo_model, tmp_path / "calls")

    replies_df = draft_replies(spark, source_dir, model, MINIMAL_TEMPLATE)
    responses = [
        json.loads(text)
        for _, text in collect_sorted_rows(replies_df, "request_id", "response")
    ]
    assert responses[:2] == [{"hasil": "<\nnewest\n>", "complaint": "newest"}] * 2
    assert responses[2:] == [{"hasil": NOT_FOUND, "complaint": None}] * 4
    assert replies_df.count() == 6
    assert get_calls() == ["<\nnewest\n>"]


def test_rerun_calls_model_only_for_changed_and_failed_prompts(spark, tmp_path):
    def write_source(name: str, *descriptions: str) -> str:
        feed = [
            {"change_id": n, "id": f"C-{n}", "description": text}
            for n, text in enumerate(descriptions)
        ]
        reply_requests = requests("C-0", "C-1", "C-2", "C-3")
        return write_source_tables(
            tmp_path / name, complaint_changes=feed, reply_requests=reply_requests
        )

    output_dir = str(tmp_path / "out")
    limited_model = LengthLimitedModel(echo_model, max_characters=9)
    first_source_dir = write_source("first", "same", "old", "too long", "gone")
    draft_informal_replies(
        spark, first_source_dir, limited_model, MINIMAL_TEMPLATE, output_dir=output_dir
    )
    errors_df = spark.read.parquet(f"{output_dir}/drafts").filter(
        "error LIKE '%over 9'"
    )
    assert collect_sorted_rows(errors_df, "id_complaint") == [("C-2",)]

    model, get_calls = record_model_calls(echo_model, tmp_path / "calls")
    second_source_dir = write_source("second", "same", "new", "too long", "")
    replies_df = draft_replies(
        spark, second_source_dir, model, MINIMAL_TEMPLATE, output_dir=output_dir
    )
    assert get_calls() == ["<\nnew\n>", "<\ntoo long\n>"]
    expected = ["<\nsame\n>", *get_calls(), NOT_FOUND]
    assert collect_sorted_rows(replies_df, "request_id", "reply") == list(
        enumerate(expected)
    )


def test_replies_are_generated_by_chat_endpoint(spark, tmp_path, monkeypatch):
    def fake_transport(request, timeout):
        body = json.loads(request.data)
        content = f"{body['model']} on {body['messages'][0]['content'].splitlines()[1]}"
        return io.StringIO(json.dumps({"choices": [{"message": {"content": content}}]}))

    monkeypatch.setattr(
        drafting, "ChatEndpoint", partial(ChatEndpoint, transport=fake_transport)
    )
    feed = [{"change_id": 1, "id": "C-a", "description": "a hole"}]
    source_dir = write_source_tables(
        tmp_path, complaint_changes=feed, reply_requests=requests("C-a")
    )
    replies_df = drafting.model_written_replies(
        spark, source_dir, "https://model.example", "small"
    )
    assert collect_sorted_rows(replies_df, "reply") == [("small on a hole",)]


def test_corpus_scan_requires_start_date(spark, empty_dir):
    with pytest.raises(ValueError, match="needs a first day"):
        reply_corpus_scan(spark, empty_dir, first_day=None)


@pytest.mark.parametrize("calls_per_task", [1, 4])
def test_model_call_failures_are_isolated_per_row(spark, calls_per_task):
    prompts_df = spark.createDataFrame(
        [("fine",), ("unknown",), ("silent",)], "prompt string"
    )
    model = {"fine": "yes", "silent": None}.__getitem__
    with settings(spark, {CALLS_PER_TASK_CONFIG_KEY: calls_per_task}):
        assert collect_sorted_rows(with_replies(prompts_df, model, "prompt")) == [
            ("fine", "yes", None),
            ("silent", None, "The model returned no text"),
            ("unknown", None, "KeyError: 'unknown'"),
        ]


def test_restart_calls_model_only_for_complaints_without_a_stored_reply(
    spark, tmp_path
):
    complaints = [{"id": f"C-{n}", "description": "x" * n} for n in range(1, 31)]
    source_dir = write_source_tables(tmp_path, complaints=complaints)
    output_dir = str(tmp_path / "out")

    limited_model = LengthLimitedModel(echo_model, max_characters=20)
    partial_df = draft_open_replies(
        spark, source_dir, limited_model, MINIMAL_TEMPLATE, output_dir, 20, stop_after=1
    )
    stored_replies = {reply for (reply,) in collect_sorted_rows(partial_df, "reply")}
    assert None in stored_replies and 1 < partial_df.count() <= 20

    model, get_calls = record_model_calls(echo_model, tmp_path / "calls")
    final_df = draft_open_replies(
        spark, source_dir, model, MINIMAL_TEMPLATE, output_dir, 20
    )
    expected_replies = {f"<\n{complaint['description']}\n>" for complaint in complaints}
    assert get_calls() == sorted(expected_replies - stored_replies)
    assert collect_sorted_rows(final_df, "reply", "failed") == [
        (reply, False) for reply in sorted(expected_replies)
    ]


@pytest.fixture
def endpoint(monkeypatch):
    """Return a factory for a fake chat endpoint and the list of requests sent to it.

    The endpoint's transport fails with each given HTTP status in turn, then succeeds.
    """
    sent_requests = []

    def make_endpoint(*statuses: int):
        def fake_transport(request, timeout):
            sent_requests.append(request)
            if len(sent_requests) <= len(statuses):
                status = statuses[len(sent_requests) - 1]
                raise urllib.error.HTTPError(request.full_url, status, "", {}, None)
            return io.StringIO(
                json.dumps({"choices": [{"message": {"content": "Noted."}}]})
            )

        monkeypatch.setenv("MODEL_KEY", "made-up")
        model = ChatEndpoint(
            "https://model.example", "small", "MODEL_KEY", first_pause_seconds=0
        )
        return replace(model, transport=fake_transport), sent_requests

    return make_endpoint


def test_endpoint_retries_transient_errors(endpoint):
    model, sent_requests = endpoint(429, 503)
    assert model("Help") == "Noted."
    assert (
        len(sent_requests) == 3
        and sent_requests[-1].get_header("Authorization") == "Bearer made-up"
    )
    assert json.loads(sent_requests[-1].data)["messages"] == [
        {"role": "user", "content": "Help"}
    ]


@pytest.mark.parametrize(("statuses", "attempts"), [([400], 1), ([500] * 9, 4)])
def test_endpoint_raises_on_non_retryable_error_or_exhausted_retries(
    endpoint, statuses, attempts
):
    model, sent_requests = endpoint(*statuses)
    with pytest.raises(urllib.error.HTTPError):
        model("Help")
    assert len(sent_requests) == attempts
