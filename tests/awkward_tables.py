"""Small input tables that cover the edge cases their schemas allow.

All names, texts, URLs and direct messages are synthetic, and many values are deliberately
corrupted. Rows are sampled from short lists of edge cases, so collisions are frequent.
"""

from __future__ import annotations

import json
import random
from datetime import datetime

from tests.support import at, format_created_at

USERS = [0, -7, 1, 2, 3, 4, 5, 2**53 + 1, 2**63 - 1]
NAMES = ["Ann", "ann", "Bo_1", "a/b%2F+", "two\nlines", "tab\t>", " é ", "﻿mark", ""]
TAGS = ["Hot", "hot", "É", "o'k\\", "a\r\nb", " ", "😀", "￮", " ", "", None, *"pqrstuv"]
URLS = [
    *(f"http://s.example/{i}" for i in range(14)),
    "https://GO.example:80/a",
    "https://track.example/$1\\",
    "http:///no-host",
    "http://far.example?to=http://s.example/1",
]
TEXT_PARTS = [
    *["RT", "the", "The", "of,", "Swamp", "swamp,", "drain", "ß", "😀", "￮", "x" * 150],
    *[
        "@Ann",
        "@ann ",
        "@bo_1 ",
        "a@Ann",
        "@",
        "#a@b",
        "&amp;lt;",
        "&#64;",
        "&nbsp;",
        "&bogus;",
    ],
    *[" "] * 14,
    *[
        "\n",
        "\r\n",
        "\t",
        "\x1f",
        "\x85",
        "\xa0",
        "​",
        "﻿",
        "\0",
        "\\n",
        '"',
        ")",
        "%s",
    ],
    *URLS[10:],
]
MALFORMED_JSON = ["", " ", "　", "[]", "7", '{"id":1', "{'id':1}", '{"id":1}{"id":2}']
CONTROL_MESSAGES = [{}, {"limit": {"track": 3}}, {"timeout": True}, {"hangup": True}]
TOPICS = [*["posts"] * 8, "posts.replay", "old.posts", "profiles", "Posts"]
TAG_SETS = [None, {}, {"k": None}, {"k": "", "a=": "é"}, {"a": "1", "a b": "2"}]
SENSORS = ["a", "b", "c", "d", "e", "f", "é,=", ""]


class EdgeCaseTables:
    """Test data generator. Each public method returns rows for the input table of the same name."""

    def __init__(self, seed: int) -> None:
        self._chance = random.Random(seed)
        self._ids = [0, -5, 10**18 - 1, 2**63 - 1, *range(1, 120)]

    def posts(self) -> list[dict]:
        deliveries = {(self._pick(*self._ids), self._time()) for _ in range(260)}
        rows = [self._post(*delivery) for delivery in sorted(deliveries)]
        return rows + rows[::9] + rows[:1] * 60

    def feed_lines(self) -> list[dict]:
        return [
            {
                "line_id": 2**60 + i if i % 2 else i - 50,
                "connection_id": self._pick(1, 1, 1, -1, 2**63 - 1, i % 40),
                "received_at": self._time(),
                "line": self._line(),
            }
            for i in range(300)
        ]

    def topic_records(self) -> list[dict]:
        return [
            {
                "topic": self._pick(*TOPICS),
                "partition_id": self._pick(0, 0, 1, 2**40),
                "offset_no": 2**62 + 2 * i,
                "record_time": self._time(),
                "record_key": self._pick(None, None, b"", b"\xff" * 8, b"7"),
                "record_value": self._pick(
                    *[self._line().encode()] * 12, None, b"\xff<EOR>\n<EO"
                ),
            }
            for i in range(300)
        ]

    def consumer_marks(self) -> list[dict]:
        return [
            {
                "group_name": self._pick("trends", "audit"),
                "topic": self._pick("posts", "posts", "profiles", "gone"),
                "partition_id": self._pick(0, 1, 9),
                "offset_no": self._pick(-1, 2**62 + self._chance.randrange(700)),
                "marked_at": self._time(),
            }
            for _ in range(40)
        ]

    def accounts(self) -> list[dict]:
        return [
            {"user_id": user_id, "screen_name": name}
            for user_id, name in zip([*USERS[1:], 8, 9], [*NAMES, "Ann"])
        ]

    def follow_edges(self) -> list[dict]:
        return [
            {
                "follower_id": self._pick(*USERS, 77),
                "followee_id": self._pick(*USERS, 78),
            }
            for _ in range(70)
        ]

    def direct_messages(self) -> list[dict]:
        keys = {
            (
                self._pick(*self._ids[:9]),
                self._pick(*NAMES),
                self._pick("sent", "received", "Sent"),
            )
            for _ in range(120)
        }
        rows = [
            {
                "message_id": message_id,
                "owner_name": owner,
                "box": mailbox,
                "created_at": self._created_at(self._time()),
                "sender_screen_name": self._pick(None, *NAMES),
                "recipient": self._pick(
                    None, {"screen_name": self._pick(None, *NAMES)}
                ),
                "text": self._text(),
            }
            for message_id, owner, mailbox in sorted(keys)
        ]
        return rows + rows[::7]

    def redirects(self) -> list[dict]:
        targets = [*URLS[1:14], URLS[11], URLS[0], URLS[15], None, "not a link"]
        return [
            {"url": url, "target_url": target} for url, target in zip(URLS, targets)
        ]

    def saved_lines(self) -> list[dict]:
        folders = [
            self._pick("timelines", "messages", "reports", "other") for _ in range(300)
        ]
        return [
            {
                "line_id": i - 20,
                "folder": folder,
                "file_name": self._pick(*NAMES),
                "line": (
                    self._log_line() if folder == "reports" else self._archive_line()
                ),
            }
            for i, folder in enumerate(folders)
        ]

    def sensor_readings(self) -> list[dict]:
        values = [
            None,
            float("nan"),
            float("-inf"),
            -0.0,
            -2.5,
            2.0,
            10.0,
            99.75,
            110.0,
            2.0**40,
        ]
        return [
            {
                "reading_id": 300 - i,
                "client_id": self._pick(1, 1, 1, 2**53, 2**53 + 1),
                "sensor_name": self._pick("a", "a", "a", "undefined", *SENSORS),
                "tags": self._pick(*TAG_SETS),
                "recorded_at": self._pick(
                    self._time(), at(5 * self._chance.randrange(30))
                ),
                "reading": self._pick(*values),
            }
            for i in range(600)
        ]

    def sensors(self) -> list[dict]:
        parents = [
            ["b", "c", "b", None],
            ["d"],
            ["d", "top"],
            ["e"],
            ["d"],
            ["f"],
            None,
            [],
        ]
        stats = ["sum", "avg", "count", "max", "min", "Sum", "sum", "max"]
        bounds = [12.0, 2.0, 2.0, 10.0, 0.0, 1.0, float("nan"), None]
        ttls = [30, 5, 600, 0, -1, None, 1, 10**9]
        return [
            {
                "sensor_name": name,
                "parents": parent_names,
                "quota_stat": stat,
                "quota_bound": bound,
                "quota_is_upper": self._pick(True, False),
                "expiry_seconds": ttl,
            }
            for name, parent_names, stat, bound, ttl in zip(
                SENSORS, parents, stats, bounds, ttls
            )
        ]

    def word_lists(self) -> list[dict]:
        entries_by_list = {
            ("english", "en"): ["﻿the", " of\xa0", "of", "Drain", ""],
            ("english", None): ["@"],
            ("spanish", "es"): ["ß", "　"],
            ("other", "und"): ["swamp"],
            ("watch", None): [
                "swamp",
                " swamp",
                "drain",
                "the",
                "rt",
                "😀",
                "￮",
                "@ann",
                "ß",
            ],
        }
        return [
            {"list_name": name, "lang": lang, "entry": entry}
            for (name, lang), entries in entries_by_list.items()
            for entry in entries
        ]

    def favorites(self) -> list[dict]:
        return [
            {
                "user_id": self._pick(*USERS, 9, 77),
                "post_id": self._pick(*self._ids[:30], 999),
            }
            for _ in range(200)
        ]

    def searches(self) -> list[dict]:
        queries = [
            None,
            "",
            "\xa0",
            "swamp",
            "SWAMP  the",
            "the swamp the",
            "😀 %s",
            "#a@b",
            "a.*",
        ]
        return [
            {"search_id": -i, "search": query}
            for i, query in enumerate([*queries, "swamp"])
        ]

    def _pick(self, *values):
        return self._chance.choice(values)

    def _time(self) -> datetime:
        """Return a timestamp on, or a microsecond off, a boundary near one of two midnights."""
        base = at(
            days=self._pick(1, 1, 2),
            seconds=self._pick(30, 600) * self._pick(*range(-8, 8)),
        )
        return base + self._pick(0, 0, 1, -1) * datetime.resolution

    def _created_at(self, received_at: datetime) -> str | None:
        outlier = self._pick(
            datetime(1582, 10, 10), datetime(1969, 12, 31, 23, 59), at(days=10**6)
        )
        search_format = received_at.strftime("Mon, %d %b %Y %H:%M:%S +0000")
        invalid = self._pick(None, "", "Fri Feb 30 10:15:00 +0000 2024")
        valid = [format_created_at(received_at)] * 6 + [
            format_created_at(self._time())
        ] * 3
        return self._pick(*valid, format_created_at(outlier), search_format, invalid)

    def _text(self) -> str | None:
        parts = self._chance.choices(TEXT_PARTS, k=self._pick(0, 1, 8, 8, 20, 60))
        return self._pick(None, *["".join(parts), " ".join(parts)] * 5)

    def _entities(self) -> dict | None:
        tags = [{"text": self._pick(*TAGS)} for _ in range(self._pick(0, 1, 1, 2, 5))]
        hashtags = self._pick(None, [None, *tags], *[tags] * 9)
        return self._pick(None, *[{"hashtags": hashtags}] * 9)

    def _post(self, post_id: int, received_at: datetime) -> dict:
        retweeted_status = {
            "screen_name": self._pick(None, *NAMES),
            "text": self._text(),
        }
        return {
            "post_id": post_id,
            "received_at": received_at,
            "created_at": self._created_at(received_at),
            "user_id": self._pick(1, 1, 1, 1, *USERS),
            "screen_name": self._pick(None, *NAMES, *TAGS),
            "user_location": self._pick(None, "", "Here\n"),
            "lang": self._pick(None, "", "en", "en", "EN", "es", "und"),
            "text": self._text(),
            "entities": self._entities(),
            "in_reply_to_status_id": self._pick(
                None, 0, -9, post_id, post_id - 1, post_id // 2
            ),
            "retweeted_id": self._pick(None, self._pick(*self._ids[:14])),
            "retweeted_user_id": self._pick(None, *USERS),
            "retweeted_status": self._pick(None, None, retweeted_status),
        }

    def _line(self) -> str:
        post = {
            "id": self._pick(None, *self._ids[:40]),
            "created_at": self._created_at(self._time()),
            "text": self._text(),
            "user": self._pick(
                None, {}, *[{"id": 1, "screen_name": self._pick(*TAGS)}] * 5
            ),
            "entities": self._entities(),
            "Text": self._pick(None, 1, 1.5, 2**64, "a", [[], [True]], {"id": None}),
        }
        deletion = {"delete": {"status": {"id": self._pick(None, *self._ids[:60])}}}
        message = self._pick(
            *[post] * 9, deletion, self._pick(*CONTROL_MESSAGES, post | deletion)
        )
        line = json.dumps(message, ensure_ascii=self._pick(True, False))
        return self._pick(
            *[line] * 9, f" {line}\t", self._pick(*MALFORMED_JSON, line[:-1])
        )

    def _archive_line(self) -> str:
        item_id = self._pick(*self._ids[:12], "007", "x", "")
        date = self._pick(
            "2024-03-09 00:00:07 UTC", "2023-12-31T23:59:59+00:00", "2023-02-30"
        )
        text = (self._text() or "").replace("\n", " ")
        padding = self._pick("", "", " ", "\xa0")
        return f"{padding}{item_id} {date} <{self._pick('Ann', '', 'a b')}>{text}"

    def _log_line(self) -> str:
        key = self._pick("hashtag", "text", "sn", "keyword")
        time = self._time()
        delimiter_terms = ["o'k", "'\"", "}, {"]
        terms = self._chance.choices(
            [*NAMES, *TEXT_PARTS, *delimiter_terms], k=self._pick(0, 3, 3)
        )
        line = repr(
            [
                {"count": self._pick(1, 2), key: term, "timestamp": time}
                for term in terms
            ]
        )
        return self._pick(line, line, line, f" {line}\t", line[:-2], "")
