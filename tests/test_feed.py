"""All feed messages in these tests, including the malformed ones, are synthetic."""

from __future__ import annotations

import json

from moodwire.sources import feed


def parse(frame, payloads):
    return feed.parse_feed(
        frame([(payload,) for payload in payloads], "payload string")
    ).collect()


def test_well_formed_payload_requires_single_complete_object(frame):
    post = '{"id": 1, "text": "x"}'
    expected_kinds = {
        post: "post",
        f" {post}\r": "post",
        "": "blank",
        " \t\x00": "blank",
        '{"delete": {"status": {"id": 1}}}': "other",
        '{"id": 1.0, "text": "x"}': "other",
        '{"id": 1e3, "text": "x"}': "other",
        '{"id": 9223372036854775808, "text": "x"}': "other",
        '{"ID": 1, "Text": "x"}': "other",
        post[:-1]: "malformed",
        post + post: "malformed",
        post + ",1": "malformed",
        post + "] and more": "malformed",
        f"[{post}]": "malformed",
        post.replace('"', "'"): "malformed",
        '{"id": 1, "text": "x",}': "malformed",
        '{"id": 1, "text": "x", "n": NaN}': "malformed",
        '{"id": 01, "text": "x"}': "malformed",
        '{"id": 1, "text": "raw\ttab"}': "malformed",
        "503": "malformed",
    }
    assert {
        row.payload: row.kind for row in parse(frame, expected_kinds)
    } == expected_kinds


def test_single_character_mutations_match_stdlib_json_validation(frame):
    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    valid_json = json.dumps(
        {"id": 10, "text": 'é"', "user": {"id": -1.5}, "tags": [True, None]}
    )
    mutations = {
        valid_json[:pos] + inserted + valid_json[pos + n_removed :]
        for pos in range(len(valid_json) + 1)
        for n_removed in (0, 1)
        for inserted in ["", *'{}[],:"\\0e.- x']
    }
    assert {
        row.payload for row in parse(frame, mutations) if row.kind != "malformed"
    } == set(filter(is_json_object, mutations))


def test_parses_top_level_post_fields_losslessly(frame):
    message = {
        "user": {"id": 2**53 + 1, "lang": "fr"},
        "retweeted_status": {"id": 5, "text": "inner"},
        "id": 2**63 - 1,
        "text": ' "é" 😀\n',
        "created_at": "Mon Mar 10 08:00:02 +0200 2025",
    }
    (row,) = parse(frame, [json.dumps(message)])
    assert (row.post_id, row.author_id, row.text) == (
        2**63 - 1,
        2**53 + 1,
        message["text"],
    )
    assert (row.lang, row.is_retweet, row.created_unix) == (None, True, 1_741_586_402)


def test_invalid_timestamp_becomes_null_without_dropping_post(frame):
    timestamps = [
        "Mon Feb 30 06:00:02 +0000 2025",
        "Mon Mar 10 25:00:02 +0000 2025",
        "2025-03-10",
        "",
        17,
    ]
    rows = parse(
        frame,
        [
            json.dumps({"id": 1, "text": "", "created_at": timestamp})
            for timestamp in timestamps
        ],
    )
    assert {(row.kind, row.created_unix) for row in rows} == {("post", None)}
