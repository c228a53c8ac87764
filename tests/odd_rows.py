"""Small input tables with nulls, duplicates, ties, malformed text and a hot key that holds a third of the rows.

All accounts, pages, applications and corrupted documents are synthetic test data.
"""

import json
from random import Random

from playledger.schemas import APPLICATION_FIELDS
from tests.support import timestamp_at_hour

ACCOUNTS = [str(70000000000000000 + i) for i in range(45)]
GAMES = range(10, 260, 10)
PROFILE_URL_PREFIX = "https://community.example/id/"

APPLICATION = {
    "member_id": "101",
    "annual_inc": "64000",
    "bc_open_to_buy": "",
    "bc_util": "41.5",
    "total_il_high_credit_limit": "22000",
    "dti": "7.25",
    "int_rate": " 12.50%",
    "term": " 36 months",
    "loan_amnt": "9000",
    "funded_amnt": "8500",
    "grade": "B",
}

# Maps each feature to its default value and tree split threshold.
_FEATURES = {
    "loan_amnt": (5000.0, 9000.0),
    "funded_amnt": (5000.0, 4000.0),
    "int_rate": (0.1, 0.125),
    "annual_inc": (None, 50000.0),
    "dti": (9.0, 5.0),
    "bc_util": (float("nan"), 41.0),
    "bc_open_to_buy": (1.0, 50.0),
    "total_il_high_credit_limit": (1.0, 100.0),
    "revol_util": (None, 50.0),
    "emp_title_freq": (2.0, 20.0),
    "addr_state_freq": (2.0, 30.0),
    "term_ 36 months": (1.0, 0.5),
    "term_ 60 months": (0.0, 0.5),
    "addr_state_CA": (1.0, 0.5),
    "purpose_car": (0.0, 0.5),
}
_EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "RENT",
    "OWN",
    "-5",
    "+7",
    " 12 ",
    "52000.5",
    "1.",
    "1e3",
    "$1,200",
    "１２",
    "3000000000",
]


def member_block(name: str, status: str = "online", link: str | None = None) -> str:
    link = f'<a href="{PROFILE_URL_PREFIX}{name}">face</a>' if link is None else link
    onclick = f"top.location.href='{PROFILE_URL_PREFIX}{name}'"
    inner_html = f'<div><div><div>{link}</div></div><a href="{PROFILE_URL_PREFIX}{name}/home">home</a></div>'
    return f'<div class="member_block {status}" onclick="{onclick}">{inner_html}</div>'


def library(account: str, *games: tuple[int | None, int | None]) -> dict:
    """Build a row compatible with both the ``owned_games`` and ``recent_games`` schemas."""
    game_records = [
        {"appid": appid, "playtime_forever": minutes, "playtime_2weeks": minutes}
        for appid, minutes in games
    ]
    return {
        "steamid": account,
        "game_count": len(games),
        "total_count": len(games),
        "games": game_records,
    }


def friend_list(account: str, *friends: str | None) -> dict:
    return {
        "steamid": account,
        "friends": [{"steamid": friend, "friend_since": 7} for friend in friends],
    }


def reply(
    fetch_id: int, account: str, endpoint: str, hours: float, payload: dict
) -> tuple:
    root_key = "friendslist" if endpoint == "friends" else "response"
    return (
        fetch_id,
        account,
        endpoint,
        timestamp_at_hour(hours),
        200,
        json.dumps({root_key: payload}),
    )


def message(message_id: int, hours: float = 0, **overrides: str | None) -> tuple:
    return (
        message_id,
        None,
        json.dumps({**APPLICATION, **overrides}),
        timestamp_at_hour(hours),
        timestamp_at_hour(hours),
    )


def make_scorer_tables() -> dict[str, list[tuple]]:
    """Build a feature template and one decision stump per feature, rotating missing values among the three leaves."""
    nodes = [(0, 0, True, "", 0.0, 0, 0, 0, 0.05)]
    for tree_index, (feature, (_, threshold)) in enumerate(_FEATURES.items(), 1):
        root = 4 * tree_index
        nodes.append(
            (
                root,
                root,
                False,
                feature,
                threshold,
                root + 1,
                root + 2,
                root + 1 + tree_index % 3,
                0.0,
            )
        )
        for leaf in range(root + 1, root + 4):
            nodes.append(
                (leaf, root, True, "", 0.0, leaf, leaf, leaf, leaf**2 % 23 / 997)
            )
    template = [
        (index, feature, default)
        for index, (feature, (default, _)) in enumerate(_FEATURES.items())
    ]
    return {"feature_template": template[::-1], "model_nodes": nodes}


class _RowGenerator(Random):
    def account(self) -> str:
        return ACCOUNTS[3] if self.random() < 1 / 3 else self.choice(ACCOUNTS)

    def damaged(self, document: str) -> str | None:
        corruptions = [
            None,
            "",
            "null",
            "[]",
            "{}",
            "<html>busy</html>",
            document[:-3],
            document[:-1] + ",}",
        ]
        corruptions += [
            document + " x",
            document + document,
            document.replace('"', "'"),
            "\N{ZERO WIDTH SPACE}" + document,
        ]
        return (
            self.choice(corruptions)
            if self.random() < 0.2
            else self.choice(["", " \n"]) + document
        )

    def library(self) -> dict:
        minutes = [None, -5, 0, 10, 10, 10, 60, 600]
        games = [
            (self.choice([None, 10, 10, 10, *GAMES]), self.choice(minutes))
            for _ in range(self.randrange(12))
        ]
        edge_cases = [
            {"games": None},
            {"games": [None]},
            {"game_count": None, "total_count": 0},
            {"total_count": None},
        ]
        return library(self.account(), *games) | self.choice([*edge_cases, *[{}] * 14])

    def friend_list(self) -> dict:
        friends = [
            self.account() if self.random() < 0.9 else None
            for _ in range(self.randrange(6))
        ]
        return friend_list(self.account(), *friends) | self.choice(
            [{"friends": None}, {"friends": [None]}, *[{}] * 12]
        )

    def reply(self, fetch_id: int) -> tuple:
        account = self.account()
        endpoint = self.choice(
            ["summary", "summary", "owned", "friends", "recent", "badges"]
        )
        player = {
            "steamid": account,
            "personaname": self.choice(["ann", "ann", "Ann ", 'a"ñ☺', None]),
            "loccountrycode": self.choice(["DE", "DE", "DE", "de", "", None]),
            "gameid": self.choice(["10", "9", "", None]),
            "profileurl": self.choice(
                [
                    f"{PROFILE_URL_PREFIX}ann/",
                    f"{PROFILE_URL_PREFIX}/",
                    "https://community.example/profiles/1",
                ]
            ),
            "timecreated": 1500000000,
        }
        payloads = {
            "summary": {"players": self.choice([[], *[[player]] * 9])},
            "friends": self.friend_list(),
        }
        *request_fields, _, body = reply(
            fetch_id,
            account,
            endpoint,
            self.randrange(60),
            payloads.get(endpoint, self.library()),
        )
        return *request_fields, self.choice([None, 429, *[200] * 8]), self.damaged(body)

    def catalog_line(self, appid: int | None) -> str:
        genres = ["Action", "RPG", "Indie", None]
        words = ["<p>", "Sword", "sword", "é", "x2", "map", "a<b", "sea"]
        entry = {
            "steam_appid": appid,
            "name": self.choice([f"Game {appid}", f"Game {appid}", "Twin's ☺", None]),
            "header_image": f"https://cdn.example/{appid}.jpg",
            "required_age": self.choice([0, "18", 300]),
            "genres": [
                {"description": self.choice(genres)} for _ in range(self.randrange(4))
            ],
            "developers": self.choice(
                [None, ["Indie"], ["Ash", "Ash"], ["Birch", None]]
            ),
            "detailed_description": " ".join(self.choices(words, k=6)),
        }
        return self.damaged(json.dumps(entry)) or ""

    def application(self) -> dict:
        fields = APPLICATION | {
            "member_id": self.choice(
                ["101", str(self.randrange(100, 120)), str(self.randrange(100, 120))]
            ),
            "annual_inc": self.choice(["64000", str(self.randrange(20000, 90000))]),
            "int_rate": self.choice([" 12.50%", " 12.50%", "7.1%%", "19"]),
            "term": self.choice([" 36 months", " 36 months", " 60 months", "48"]),
            "fund_rate": self.choice([None, "80"]),
            "grade": self.choice(["A", "B", "b", "AB", None]),
            "emp_title": self.choice(["Nurse", "Nurse", "nurse", "Nurse ", "", None]),
            "addr_state": self.choice(["CA", "NY", "", None]),
            "purpose": self.choice(["car", "Car", None]),
            "revol_util": self.choice(["69.4%", "3%", "n/a"]),
        }
        fields_to_corrupt = self.sample(
            [*APPLICATION, "fund_rate"], self.choice([0, 0, 1, 1, 2])
        )
        return (
            dict.fromkeys(APPLICATION_FIELDS)
            | fields
            | {
                field: self.choice(_EDGE_CASE_NUMERIC_STRINGS)
                for field in fields_to_corrupt
            }
        )

    def archived_application(self, application_id: int) -> dict:
        applied_at = self.choice(
            [
                None,
                *[timestamp_at_hour(-360 * self.randrange(24) - self.choice([0, 0, 1]))]
                * 9,
            ]
        )
        roi = self.choice(
            [None, float("nan"), float("inf"), *[self.uniform(-0.2, 0.3)] * 7]
        )
        return self.application() | {
            "application_id": application_id,
            "applied_at": applied_at,
            "roi": roi,
        }

    def message(self, message_id: int) -> tuple:
        fields = self.application() | {
            "id": self.choice([None, "", 7, "7", str(message_id // 2)]),
            "desc": "ñ",
        }
        payload = self.damaged(
            json.dumps(fields, ensure_ascii=False, indent=self.choice([None, 9, "\r"]))
        )
        hours = self.randrange(200) / 4
        return (
            message_id,
            None,
            payload,
            self.choice(
                [
                    None,
                    timestamp_at_hour(hours),
                    timestamp_at_hour(hours - 1 / 6),
                    timestamp_at_hour(hours - 30),
                ]
            ),
            timestamp_at_hour(hours),
        )

    def name(self) -> str:
        return f"user_{ACCOUNTS.index(self.account())}"

    def member_page(self, fetch_id: int) -> tuple:
        statuses = ["online", "in-game", "in-game", "Online", "offline"]
        links = [None, None, None, ""]
        body = "".join(
            member_block(self.name(), self.choice(statuses), self.choice(links))
            for _ in range(9)
        )
        return (
            fetch_id,
            self.randrange(3),
            self.randrange(1, 4),
            "list",
            timestamp_at_hour(0),
            self.choice([None, *[body] * 9]),
        )

    def profile_page(self, fetch_id: int) -> tuple:
        script = (
            f'<script>var profile = {{"steamid":"{self.choice(ACCOUNTS)}"}};</script>'
        )
        showcase_slot = f'<div data-economy-item="1/2/3/{self.account()}" class="showcase_slot item_showcase_item ">'
        body = self.choice(
            [None, "gone", showcase_slot, script, script, script + showcase_slot]
        )
        return (
            fetch_id,
            PROFILE_URL_PREFIX + self.name(),
            timestamp_at_hour(self.randrange(3)),
            body,
        )

    def with_copies(self, rows: list) -> list:
        return self.sample(
            all_rows := rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 12,
            len(all_rows),
        )


def tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for all twelve input tables."""
    generator = _RowGenerator(seed)
    return {
        "member_pages": [generator.member_page(i) for i in range(14)],
        "profile_pages": [generator.profile_page(i) for i in range(110)],
        "api_responses": [generator.reply(i) for i in range(300)],
        "user_index": [
            (2 * i, account) for i, account in enumerate(ACCOUNTS[:38] + ACCOUNTS[2:5])
        ],
        "owned_games": generator.with_copies([generator.library() for _ in range(70)]),
        "friend_lists": generator.with_copies(
            [generator.friend_list() for _ in range(70)]
        ),
        "recent_games": generator.with_copies([generator.library() for _ in range(90)]),
        "game_details": list(
            enumerate(map(generator.catalog_line, [None, *GAMES, *GAMES[:9], 999]))
        ),
        "loan_applications": [generator.archived_application(i) for i in range(300)],
        "loan_messages": generator.with_copies(
            [generator.message(i) for i in range(160)]
        ),
        **make_scorer_tables(),
    }
