"""Input tables sampled from small pools of edge-case values to exercise their combinations.

All data is synthetic, including the malformed timestamps, durations and JSON.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from tallyhouse.sources.inputs import BOX_SCORE_MEASURES, PLAYER_ATTRIBUTES

# Names that differ only in case, padding or Unicode normalization form, and two that sort in
# opposite orders by code point and by UTF-16 code unit.
NAMES = ["Ada", "ada", "Ada ", "Zoë", "Zoë", "Ａ", "\U0001d400", '"\\', "", "null"]
TEXTS = [None, "", " ", "6-10", "6-9", "Undrafted", "line\nbreak"]

PLAYER_IDS = [-3, 0, 2, 9, 10, 11, 12, 13, 100, 2**62, 2**62 + 1, 2**63 - 1]
TEAM_IDS = [1, 2, 9, 10]
USER_IDS = [-1, 0, 7, 8, 9, 10, 2**60, 2**60 + 1]

INVALID_TIMES = [
    None,
    "",
    "n/a",
    "2023-01-08",
    "2023-01-08 10:00",
    "2023-01-08T10:00:00",
    " 2023-01-08 10:00:00",
    "2023-01-08 10:00:00\n",
    "2023-01-08 10:00:00Z",
    "2023-01-08 10:00:00.",
    "2023-01-08 10:00:00.1234567",
    "2023-01-08 24:00:00",
    "2023-01-08 23:59:60",
    "2023-1-8 10:00:00",
    "2023-02-29 10:00:00",
    "0000-01-01 00:00:00",
    "٢023-01-08 10:00:00",
]

ARRAYS = [None, [], [None], [0.0], [1.5, None, -2.0], [2.0] * 8, [None, *[0.25] * 34]]


def _sample_rows(seed: int, count: int, **pools: Sequence) -> list[dict]:
    rng = random.Random(seed)
    return [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]


def _deduplicate_by_key(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def _generate_player_seasons() -> list[dict]:
    sampled_rows = _sample_rows(
        1,
        70,
        player_name=NAMES,
        season=[1995, 1996, 1997, 1999, 2000, 2001, 2017, 2019, 2020, 2021, 2022, 2023],
        gp=[None, 0, 82],
        pts=[None, 0.0, 10.0, 10.5, 15.0, 15.5, 20.0, 20.5],
        reb=[None, 1.5, 4.0],
        ast=[None, 0.0, 7.25],
        **dict.fromkeys(PLAYER_ATTRIBUTES, TEXTS),
    )
    single_season_rows = [
        {"player_name": f"only {year}", "season": year}
        for year in (1995, 2020, 2021, 2022)
    ]
    unchanged_rows = [
        {"player_name": "steady", "season": year, "pts": 30.0}
        for year in range(2018, 2023)
    ]
    rows = (
        _deduplicate_by_key(sampled_rows, "player_name", "season")
        + single_season_rows
        + unchanged_rows
    )
    return rows + rows[::5]


def _games() -> list[dict]:
    rows = _sample_rows(
        2,
        30,
        game_date_est=[
            None,
            *(date(2022, 3, day) for day in range(10, 17)),
            date(2023, 1, 1),
        ],
        season=[None, 2020, 2021, 2021, 2022, 2022],
        home_team_id=[None, *TEAM_IDS],
        visitor_team_id=[None, *TEAM_IDS],
        pts_home=[None, 0, 39],
        pts_away=[None, 0, 30],
        home_team_wins=[None, 0, 0, 1, 1, 2],
    )
    reconciled_game = {
        "home_team_id": 1,
        "visitor_team_id": 2,
        "pts_home": 5,
        "pts_away": 0,
    }
    return [
        {**row, "game_id": game_id}
        for game_id, row in enumerate([reconciled_game, *rows])
    ]


def _generate_game_details() -> list[dict]:
    rows = _sample_rows(
        3,
        260,
        game_id=[None, *range(4, 34)],
        team_id=[None, 1, 1, 1, *TEAM_IDS],
        team_abbreviation=[None, "", "AAA", "aaa", "BBB"],
        player_id=[None, *PLAYER_IDS],
        player_name=[None, *NAMES],
        start_position=[None, "", "F", "g"],
        comment_text=[None, "DNP", "dnp", "DND\nNWT", "xNWTx"],
        minutes_text=[
            None,
            "",
            "7",
            "7:",
            "1:2:3",
            " 1:30",
            "1:30\n",
            "12:xx",
            "0:90",
            "31:07",
        ],
        **dict.fromkeys(BOX_SCORE_MEASURES, [None, -1, 0, 9, 30]),
    )
    near_duplicates = [{**row, "plus_minus": 99} for row in rows[::9]]
    other_game_rows = [
        {**row, "game_id": 5, "comment_text": "NWT"} for row in rows[::11]
    ]
    isolated_rows = [
        {"game_id": 0, "team_id": 1, "player_id": 500, "pts": 5},
        {"game_id": 0, "team_id": 2, "player_id": 501},
        {
            "game_id": 600,
            "team_id": 1,
            "player_id": 600,
            "team_abbreviation": "AAA",
            "pts": 0,
        },
        *(
            {"game_id": 700, "player_id": player_id, "team_abbreviation": "X"}
            for player_id in (70, 71)
        ),
    ]
    return (
        rows + rows[::7] + near_duplicates + other_game_rows + isolated_rows + [{}, {}]
    )


def _generate_web_events() -> list[dict]:
    days = ["2022-11-06", "2022-12-31", "2023-02-01", "2023-03-12"]
    days += [
        f"2023-01-{day:02d}" for day in (1, 2, 5, 8, 9, 17, 24, 25, 27, 28, 30, 31)
    ]
    times_of_day = ["00:00:00", "02:30:00.5", "02:30:00.500000", "23:59:59.999999"]
    rng = random.Random(4)
    rows = _sample_rows(5, 130, user_id=[None, *USER_IDS], url=[None, "", "/a", "/A"])
    for row in rows:
        row["event_time"] = f"{rng.choice(days)} {rng.choice(times_of_day)}"
        delay = timedelta(hours=rng.choice([-30, 0, 0, 1, 24, 48, 240]))
        row["received_at"] = datetime.fromisoformat(row["event_time"]) + delay
    received_at = datetime(2023, 1, 8, 12)
    invalid_rows = [
        {"user_id": 99, "event_time": text, "received_at": received_at}
        for text in INVALID_TIMES
    ]
    single_visit_rows = [
        {
            "user_id": 1000 + index,
            "event_time": f"{day} 12:00:00",
            "received_at": received_at,
        }
        for index, day in enumerate(days)
    ]
    redelivered_rows = [
        {**row, "received_at": datetime(2023, 3, 20)} for row in rows[::10]
    ]
    return rows + rows[::6] + redelivered_rows + invalid_rows + single_visit_rows


def _generate_metrics(seed: int, count: int, nulls: Sequence) -> list[dict]:
    months = [
        date(2022, 10, 1),
        date(2022, 12, 1),
        date(2022, 12, 30),
        date(2023, 1, 1),
    ]
    return _sample_rows(
        seed,
        count,
        user_id=[*nulls, 7, 8, 555, 2**60],
        month_start=[*nulls, *months, date(2023, 2, 1)],
        metric_name=[*nulls, "site_hits", "SITE_HITS", ""],
        metric_array=ARRAYS,
    )


def _generate_staged_edges() -> list[dict]:
    rows = _sample_rows(
        8,
        150,
        subject_identifier=[None, "9", "9", "10", "09", " 9", "404"],
        subject_type=[None, *["player"] * 5, "Player", ""],
        object_identifier=[None, "1", "9", "9"],
        object_type=[None, "team", "team", "team", "game", "team "],
        edge_type=[None, *["plays_on"] * 4, "plays_in", "coaches"],
        properties=[
            None,
            "",
            " ",
            "{}",
            "[1, 2]",
            "null",
            '{"a": 1} x',
            '{"a": 1',
            "{'a': 1}",
        ],
    )
    return rows + rows[::8]


def generate_tables() -> dict[str, list[dict]]:
    """Generate the rows of each input table, keyed by table name."""
    names = [None, *NAMES]
    return {
        "player_seasons": _generate_player_seasons(),
        "teams": _sample_rows(
            9,
            12,
            team_id=[1, 2, 9, 77],
            abbreviation=[None, "AAA"],
            nickname=names,
            city=names,
            arena=TEXTS,
            yearfounded=[None, 1950],
        ),
        "games": _games(),
        "game_details": _generate_game_details(),
        "web_events": _generate_web_events(),
        "stored_metrics": _deduplicate_by_key(
            _generate_metrics(6, 60, []), "user_id", "month_start", "metric_name"
        ),
        "metric_updates": _generate_metrics(7, 70, [None]),
        "staged_edges": _generate_staged_edges(),
    }
