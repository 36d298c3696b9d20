"""Small, randomly generated test tables with frequent ties, nulls and duplicates."""

import json
import random
from datetime import timedelta

from feedmart import schemas
from tests.helpers import DAY_1, DAY_2, DAY_3, parse_timestamp, comment, post, tags

TEXTS = [
    None,
    "",
    " ",
    "a",
    "B",
    "é",
    "é",
    "～",
    "😀" * 49,
    "x" * 50,
    "y" * 150,
    "z" * 151,
]
TAGS = ["", "a", "A", "a ", "#a", "é", "é", "～", "😀", *"bcdefghi"]
LOCATIONS = [None, "Unknown", "unknown", "", "Oslo", "Oslo ", "Lima"]
GENDERS = [None, "", "female", "Female", "male", "other"]
NUMBER_TEXTS = [
    *(None, "", "n/a", "1.2k", "1,200", "1e3", "3000000000", "2147483648"),
    *("30", " 30 ", "25.7", "-1", "-0.9", "2147483647.9", "0"),
]
TIME_TEXTS = [
    *(
        None,
        "",
        "unknown",
        "2024",
        "2024-02-30",
        "0000-00-00 00:00:00",
        "31/03/2024 10:15",
    ),
    *(
        "2024-03-10",
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:00Z",
        "2024-03-10T08:00:00+05:30",
    ),
    *("2024-03-10T02:30:00.000001", "2024-02-29T23:30:00-05:00"),
]
# Timestamps near month and week boundaries and New York's daylight saving time transition.
BASE_TIMESTAMPS = [
    parse_timestamp(text)
    for text in ("2023-12-31T23:30", "2024-02-29T23:30", "2024-03-10T02:30")
]
TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, 90, -30, 60 * 24 * 7)
] + [
    timedelta(minutes=30, microseconds=1),
    timedelta(minutes=60, microseconds=1),
]
OVERSIZED_TAG_LIST = [f"t{n}" for n in range(90)]


class EdgeCaseTables:
    """Generates tables with a third of the rows on one hot key. ``as_id`` maps numbers to IDs."""

    def __init__(self, seed: int, as_id=int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._as_id = as_id

    def build(self) -> dict[str, list[dict]]:
        days = [DAY_1, DAY_2, DAY_3]
        return {
            schemas.USERS: [self._stored_user(n) for n in range(1, 36)],
            schemas.POSTS: [self._stored_post(n) for n in range(1, 281)],
            schemas.POST_TAGS: tags(
                {self._as_id(n): self._stored_tags(n) for n in range(1, 301)}
            ),
            schemas.COMMENTS: [
                comment(
                    self._id(300, False),
                    self._id(200),
                    self._time(),
                    self._pick(TEXTS[:4]),
                )
                for _ in range(2100)
            ],
            schemas.FEED_RECORDS: [
                self._record() | {"feed_date": self._pick(days)} for _ in range(150)
            ],
            schemas.FEED_FILES: [
                {"file_id": n, "body": self._document()} for n in range(60)
            ],
        }

    def _id(self, max_id: int, nullable: bool = True):
        if nullable and self._random.random() < 0.08:
            return None
        return self._as_id(
            1 if self._random.random() < 1 / 3 else self._random.randint(1, max_id)
        )

    def _time(self):
        return (
            None
            if self._random.random() < 0.08
            else self._pick(BASE_TIMESTAMPS) + self._pick(TIME_OFFSETS)
        )

    def _some(self, factory):
        if self._random.random() < 0.1:
            return None
        count = self._random.randint(0, 4)
        return [
            None if self._random.random() < 0.05 else factory() for _ in range(count)
        ]

    def _profile(self) -> dict:
        text_fields = {
            field: self._pick(TEXTS[:4]) for field in ("username", "email", "name")
        }
        return text_fields | {"gender": self._pick(GENDERS)}

    def _stored_user(self, number: int) -> dict:
        age = self._pick([None, -1, 0, 24, 25, 30, 44, 45, 999])
        user_fields = {
            "user_id": self._as_id(number),
            "age": age,
            "date_created": self._time(),
        }
        return self._profile() | user_fields

    def _stored_post(self, number: int) -> dict:
        max_reactions = self._pick([0, 1, 2, 40])
        return post(
            self._as_id(number),
            self._id(60),
            self._time(),
            post_text=self._pick(TEXTS),
            location=self._pick(LOCATIONS),
            shares=2**31 - 1 if number in (7, 8) else self._pick([-1, 0, 0, 1]),
            comments_count=self._pick([0, 1, 4]),
            **{
                kind: self._random.randint(0, max_reactions)
                for kind in schemas.REACTIONS
            },
        )

    def _stored_tags(self, number: int) -> list[str]:
        extra_tags = (
            self._random.sample(OVERSIZED_TAG_LIST, 70) if number in (3, 4, 5) else []
        )
        return extra_tags + self._random.sample(TAGS, self._random.randint(0, 4))

    def _record(self) -> dict:
        return self._profile() | {
            "user_id": self._id(45),
            "age": self._pick(NUMBER_TEXTS),
            "date_created": self._pick(TIME_TEXTS),
            "posts": self._some(self._delivered_post),
        }

    def _delivered_post(self) -> dict:
        reactions = {kind: self._pick([None, 0, 1, 5]) for kind in schemas.REACTIONS}
        return {
            "post_id": self._id(340),
            "post_text": self._pick(TEXTS),
            "timestamp": self._pick(TIME_TEXTS),
            "location": self._pick(LOCATIONS),
            "shares": self._pick(NUMBER_TEXTS),
            "reactions": self._pick([None, reactions, reactions]),
            "tags": self._some(lambda: self._pick(TAGS)),
            "comments": self._some(self._delivered_comment),
        }

    def _delivered_comment(self) -> dict:
        text = self._pick(TEXTS[:4])
        timestamp = self._pick(TIME_TEXTS)
        return {"user_id": self._id(6), "comment": text, "timestamp": timestamp}

    def _document(self) -> str:
        payload = self._pick([self._record(), [self._record() for _ in range(3)]])
        body = json.dumps(
            payload, indent=self._pick([None, 1]), ensure_ascii=self._pick([0, 1])
        )
        invalid_bodies = [
            body[:-1],
            body + "]",
            "",
            "[]",
            "[null]",
            '"soon"',
            "<html>",
            '{"posts": 1}',
        ]
        return body if self._random.random() < 0.7 else self._pick(invalid_bodies)
