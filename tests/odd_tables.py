"""Small landing tables generated from edge-case values.

All data is synthetic, including the deliberately truncated and corrupted strings.
"""

import json
import random
import unicodedata
from datetime import datetime, timedelta
from pathlib import Path

from regionfeed.schema import ALERT_FIELDS, MESSAGE_FIELDS
from tests.support import append_parquet_file

DATES = ["20250731", "20250801", "20250915", "20251102"]
DISTRICTS = [
    (1, "가도", "가시", 1000),
    (2, "가도", "나군", None),
    (3, "나도", "가시", 30),
    (4, "나도", "다구", 4),
    (5, "나도", "다구", 500),
    (6, "다시", "전체", 60),
    (7, "라도", "빈 곳", 7),
]
REGION_FRAGMENTS = [
    *["가도 가시", "가도 나군", "나도 가시", "나도 다구"] * 4,
    *[
        "가도",
        "가도 전체",
        "다시",
        "전체",
        "전체 전체",
        "전체 가시",
        "가도 가시 전체",
        "라도 빈 곳",
    ],
    *[
        "",
        " ",
        " 가도 가시",
        "가도 가시 ",
        "가도  가시",
        "나도 ",
        "\t나도 다구　",
        " 가도\x1f",
    ],
    *[
        "가도 가씨",
        "나도가시",
        "마도 마구",
        "🚨 \U0001f600",
        "～ z",
        unicodedata.normalize("NFD", "가도 가시"),
    ],
]
TEXTS = [
    *[
        "대피 하세요",
        " 대피\t하세요\r\n",
        unicodedata.normalize("NFD", "대피 하세요"),
        "대피대피 SHELTER shelter",
    ],
    *[
        None,
        "",
        "  ",
        "\t",
        "ſhelter",
        'say "hi" \\ / 🚨',
        '{"SN":"1"},{',
        '\\"SN\\":',
        "a\x01 b",
        ']}"}',
    ],
]
INVALID_TIMESTAMPS = [
    *[
        None,
        "",
        "2025-08-01 10:00:00",
        "2025/08/01",
        "2025/02/30 00:00:00",
        "2025/08/01 24:00:00",
    ],
    *[
        "2025/08/01 23:59:60",
        " 2025/08/01 10:00:00",
        "2025/08/01 10:00:00\n",
        "２０２５/08/01 10:00:00",
    ],
]
# The first timestamp falls in the DST gap of the test session's time zone.
EDGE_CASE_TIMESTAMPS = [
    "2025/03/09 02:30:00",
    "1969/12/31 23:59:59",
    "1500/2/28 0:0:0",
    "2024/2/29 1:2:3",
]
SERIAL_NUMBERS = [
    None,
    "",
    "007",
    "7",
    "T-1",
    "9",
    "10",
    "999999999999999999",
    "1234567890123456789",
    "-3",
]
INVALID_PAYLOADS = [
    *[
        None,
        "",
        "null",
        "17",
        "[]",
        "<html>",
        '{"totalCount":1,"body":[{"SN":"1',
        "{'body':[]}",
    ],
    *[
        '{"totalCount":1,"body":[]} x',
        '{"totalCount":1,"body":[]},{}',
        "{}",
        '{"totalCount":0}',
    ],
    *[
        '{"totalCount":"1","body":[]}',
        '{"totalCount":1.0,"body":[]}',
        '{"totalCount":true,"body":[]}',
    ],
    *[
        '{"totalCount":5,"body":null}',
        '{"totalCount":5,"body":{"SN":"1"}}',
        '{"totalCount":99,"body":""}',
    ],
    *[
        '{"totalCount":1,"body":"[{\\"SN\\":\\"1\\"}]"}',
        '{"totalCount":-4,"body":[]}',
        '{"Body":[{}]}',
    ],
]


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    generator = _RecordGenerator(seed)
    tables = {
        "alerts": generator.with_copies([generator.landing(n) for n in range(400)]),
        "api_pages": generator.with_copies(
            [page for n in range(70) for page in generator.fetch(n)]
        ),
        "record_lines": [generator.record_line(n) for n in range(120)],
        "timeline_chunks": [generator.chunk(n) for n in range(60)],
        "snapshot_lines": generator.with_copies(
            [line for n in range(24) for line in generator.file(n)]
        ),
        "link_catalog": list(
            {
                (e["feed_id"], e["snapshot_date"]): e
                for e in map(generator.entry, range(9))
            }.values()
        ),
        "link_updates": generator.with_copies([generator.update(n) for n in range(40)]),
        "districts": [
            dict(
                zip(
                    ["district_id", "primary_region", "secondary_region", "population"],
                    d,
                )
            )
            for d in DISTRICTS
        ],
    }
    for name, records in tables.items():
        generator.shuffle(records)
        append_parquet_file(data_dir, name, records[::2])
        append_parquet_file(data_dir, name, records[1::2])


class _RecordGenerator(random.Random):
    def sometimes(self, probability: float, edge_case, default):
        return edge_case if self.random() < probability else default

    def with_copies(self, records: list) -> list:
        return records + self.choices(records, k=len(records) // 8) + [records[0]] * 9

    def moment(self, date: str | None = None) -> datetime:
        """Return a random timestamp, usually on or next to a whole hour to exercise boundaries."""
        hours = self.choice([0, 1, 1, 1, 2, 7, 23, 24])
        seconds = self.choice([0, 0, 0, 1, -1, 600, 1200, 3000])
        return datetime.strptime(date or self.choice(DATES), "%Y%m%d") + timedelta(
            hours=hours, seconds=seconds
        )

    def alert(self, invalid_timestamp_rate: float = 0.1) -> dict:
        ts = self.moment()
        crt_dt = self.choice(
            [
                f"{ts:%Y/%m/%d %H:%M:%S}",
                f"{ts.year}/{ts.month}/{ts.day} {ts.hour}:{ts.minute}:{ts.second}",
            ]
        )
        crt_dt = self.sometimes(0.04, self.choice(EDGE_CASE_TIMESTAMPS), crt_dt)
        region_fragments = self.choices(
            REGION_FRAGMENTS, k=self.choice([1, 1, 1, 2, 3, 6])
        )
        return {
            "sn": self.sometimes(
                0.25, self.choice(SERIAL_NUMBERS), str(self.randrange(300))
            ),
            "crt_dt": self.sometimes(
                invalid_timestamp_rate, self.choice(INVALID_TIMESTAMPS), crt_dt
            ),
            "msg_cn": self.choice(TEXTS),
            "emrg_step_nm": self.choice(
                ["안내", "안내", "긴급", "위급", "긴급 ", "", None]
            ),
            "dst_se_nm": self.choice(
                ["호우", "호우", "산불", "기타", "호우 ", "", None]
            ),
            "rcptn_rgn_nm": self.sometimes(0.05, None, ",".join(region_fragments)),
        }

    def message(self) -> dict:
        alert = self.alert() | {"sn": self.choice([*SERIAL_NUMBERS, "1", "2"])}
        return {
            name: alert[name] if self.random() < 0.9 else None
            for name in MESSAGE_FIELDS
        }

    def landing(self, record_id: int) -> dict:
        # Some records duplicate another record's content but have their own landing metadata.
        content = self.sometimes(0.2, _RecordGenerator(self.randrange(6)), self).alert()
        landed_at = self.moment() + timedelta(milliseconds=self.choice([0, 0, 500]))
        return {
            "record_id": record_id,
            **content,
            "start_date": self.choice(DATES),
            "landed_at": landed_at,
        }

    def json_record(self, alert: dict):
        record = {
            name.upper(): value for name, value in alert.items() if self.random() < 0.97
        }
        edge_case_fields = [
            {"SN": 7},
            {"SN": True},
            {"MSG_CN": ["a", 1]},
            {"MSG_CN": {"a": None}},
            {"sn": "x"},
            {"X": 1.5},
        ]
        return record | self.sometimes(0.2, self.choice(edge_case_fields), {})

    def json_text(self, value) -> str:
        return json.dumps(
            value, ensure_ascii=self.random() < 0.3, indent=self.choice([None, None, 1])
        )

    def fetch(self, fetch_id: int) -> list[dict]:
        date = self.choice(DATES)
        feed_id = self.randrange(3)
        n_pages = self.choice([1, 1, 2, 3])
        started_at = self.moment(date)
        pages = []
        for page_no in range(
            self.sometimes(0.05, 0, 1), n_pages + self.sometimes(0.15, 3, 1)
        ):
            alerts = [
                self.sometimes(0.5, _RecordGenerator(self.randrange(20)), self).alert(
                    0.02
                )
                for _ in range(self.randrange(6))
            ]
            body = [self.json_record(alert) for alert in alerts]
            body += self.sometimes(
                0.15,
                [
                    self.choice([None, 3, '{"SN":"1"}', [{}]]),
                    self.json_record(self.alert(0)),
                ],
                [],
            )
            total_count = self.choice(
                [*[n_pages * 30] * 9, n_pages * 30 - 29, len(body), None]
            )
            pages.append(
                {
                    "feed_id": feed_id,
                    "start_date": date,
                    "fetch_id": fetch_id,
                    "page_no": page_no,
                    "fetched_at": started_at + timedelta(seconds=page_no),
                    "status": self.sometimes(0.05, self.choice([None, 204, 503]), 200),
                    "payload": self.sometimes(
                        0.15,
                        self.choice(INVALID_PAYLOADS),
                        self.json_text({"body": body, "totalCount": total_count}),
                    ),
                }
            )
        return [page for page in pages if self.random() < 0.95] or pages

    def record_line(self, line_id: int) -> dict:
        alert = self.alert()
        values = [alert[name] for name in ALERT_FIELDS]
        record = self.choice(
            [
                self.json_record(alert),
                values,
                values[:5],
                [*values, 1],
                [7, {"a": 1}, *values[2:]],
            ]
        )
        line = self.json_text(record)
        edge_case_line = self.choice(
            [
                None,
                "",
                "   ",
                "\t",
                "null",
                '"text"',
                "{}",
                line[:-1],
                line + "]",
                line + line,
                f" {line}\t",
            ]
        )
        return {
            "line_id": line_id,
            "file_name": "landing/a.jsonl",
            "raw_line": self.sometimes(0.4, edge_case_line, line),
        }

    def chunk(self, chunk_id: int) -> dict:
        messages = [
            self.sometimes(0.1, None, self.message()) for _ in range(self.randrange(7))
        ]
        return {
            "chunk_id": chunk_id,
            "start_date": self.choice(DATES),
            "primary_region": self.choice(["가도", "가도", "나도", "", None]),
            "secondary_region": self.choice(["가시", "전체", ""]),
            "messages": self.sometimes(0.1, None, messages + messages[:1]),
        }

    def file(self, run_id: int) -> list[dict]:
        key = {"run_id": run_id, **self.key_of_run(run_id)}
        return [
            {**key, "line_no": n + 1, "raw_line": self.snapshot_line()}
            for n in range(self.randrange(1, 7))
        ]

    def snapshot_line(self) -> str | None:
        chunk = self.chunk(0)
        messages = [
            (
                {k.upper(): v for k, v in m.items() if v is not None}
                if m
                else self.choice([None, 1])
            )
            for m in chunk["messages"] or []
        ]
        timeline = {
            name: chunk[name]
            for name in ["primary_region", "secondary_region"]
            if chunk[name] is not None
        }
        payload = self.json_text(timeline | {"data": messages})
        envelope = self.json_text({"json_data": payload})
        edge_case_payload = self.choice(
            [
                payload[:-1],
                payload + "}",
                "[]",
                json.dumps(timeline | {"data": {}}),
                json.loads(payload),
            ]
        )
        edge_case_line = self.choice(
            [
                None,
                "",
                envelope[:-3],
                payload,
                json.dumps({"json_data": edge_case_payload}),
                json.dumps({"json_data": edge_case_payload}),
            ]
        )
        return self.sometimes(0.25, edge_case_line, envelope)

    def key_of_run(self, run_id: int) -> dict:
        return {"feed_id": run_id % 2, "snapshot_date": DATES[run_id // 2 % len(DATES)]}

    def update(self, run_id: int) -> dict:
        key = self.key_of_run(run_id)
        link = f"https://feed.example/data/{key['snapshot_date']}/file.json"
        edge_case_link = self.choice(
            [
                None,
                "",
                link + "\n",
                link.upper(),
                link.replace("2025", "2024"),
                link.replace("file.", "file_"),
            ]
        )
        return {
            **key,
            "run_id": run_id,
            "link": self.sometimes(0.5, edge_case_link, link),
            "updated_at": self.moment(DATES[0]),
        }

    def entry(self, index: int) -> dict:
        entry = self.update(self.randrange(26))
        return entry | self.sometimes(
            0.3, {self.choice(["run_id", "updated_at"]): None}, {}
        )
