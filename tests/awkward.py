"""A small synthetic test dataset with a high density of edge cases.

One hot key has a third of the rows, timestamps tie and fall exactly on every boundary, rows are duplicated, most
fields may be null or empty, and some of the JSON payloads are deliberately malformed.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from custory import schemas
from tests.support import arrow_table, at

SECONDS_PER_DAY = 86_400
KEYS = ["hot"] * 8 + [
    "",
    " a",
    "a",
    "A",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "h",
    "é",
    "\uffee",
    "😀",
    None,
    None,
]
CUSTOMER_IDS = [None] * 9 + ["", "1", "2", "3", "4", "5", "6", "7", "8", "X", "x"]
NAMES = [None, "", "Ann", " ann ", "Ann", "Änn", 'B"o\\b\n\x1f']
EMAIL_ADDRESSES = [
    None,
    "",
    "n/a",
    "@",
    "a@x.test",
    " A@X.test ",
    "É@x.test",
    "é@x.test",
    *(f"user.name{n}@mail.test" for n in range(40)),
]
PHONE_NUMBERS = [
    None,
    "",
    "n/a",
    "000",
    "555-01",
    "(555) 01",
    "+1 55501",
    "٥٥٥",
    "555-02",
    *(f"777-{n}" for n in range(60)),
]
CONTACT_TYPES = [None, "", "home", " Home", "work"]
TOPICS = ["names", "emails", "phones", "phones", "other"]
# Seconds since the start of 2025: day and month boundaries, plus the 10 s, 30 s, 10 min and 30 min boundaries after them.
BASE_TIME_OFFSETS = [
    0,
    SECONDS_PER_DAY,
    31 * SECONDS_PER_DAY,
    45 * SECONDS_PER_DAY,
    59 * SECONDS_PER_DAY,
    83 * SECONDS_PER_DAY,
    89.5 * SECONDS_PER_DAY,
]
JITTER_SECONDS = [
    -0.000001,
    0,
    0,
    0.0005,
    5,
    10,
    10.000001,
    20,
    30,
    30.000001,
    600,
    600.000001,
    1800,
    2400,
    3600.000001,
]
TIMESTAMP_VALUES = [
    None,
    "2025-01-01T00:00:00Z",
    "2025-01-01T02:00:00+02:00",
    "2025-03-09T02:30:00.5Z",
    "2025-02-01T00:00:00.123456789-03:30",
]
MALFORMED_PAYLOADS = [
    None,
    None,
    "",
    "{",
    "[]",
    "7",
    "{}",
    '{"$type":5}',
    '{"$type":"Nope"}',
    '{"a":1} x',
    '{"a":1,}',
]

PARTITION_COUNTS = {"names": 4, "Names": 1, "phones": 2, " quiet": 3}
TOPIC_CONFIGS = [
    ("names", "retention.ms", "-1", False),
    ("names", "retention", 'a "b",\\\r\nc\n ', False),
    ("names", "note", None, False),
    ("phones", "retention.ms", str(7 * SECONDS_PER_DAY * 1000), True),
    ("emails", "retention.ms", "5\n", False),
    ("other", "retention.ms", "0", False),
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    generator = _EdgeCaseGenerator(random.Random(seed))
    partitions = [
        {"topic": topic, "partition_id": partition_id, "replicas": []}
        for topic, count in PARTITION_COUNTS.items()
        for partition_id in range(count)
    ]
    settings = [
        dict(zip(("topic", "setting", "setting_value", "is_default"), row, strict=True))
        for row in TOPIC_CONFIGS
    ]
    tables = {
        "customer_updates": (
            generator.with_copies(generator.updates()),
            schemas.UPDATE_SCHEMA,
        ),
        "update_log": (
            generator.with_copies(generator.log(TOPICS, generator.update_body, 300)),
            schemas.RECORD_SCHEMA,
        ),
        "profile_log": (
            generator.with_copies(
                generator.log(["customers360", "older"], generator.document, 120)
            ),
            schemas.RECORD_SCHEMA,
        ),
        "update_requests": (
            generator.with_copies(generator.requests()),
            schemas.REQUEST_SCHEMA,
        ),
        "metric_samples": (
            generator.with_copies(generator.samples()),
            schemas.SAMPLE_SCHEMA,
        ),
        "alert_reviews": (generator.reviews(), schemas.REVIEW_SCHEMA),
        "topic_partitions": (partitions, schemas.TOPIC_PARTITION_SCHEMA),
        "topic_settings": (settings, schemas.TOPIC_SETTING_SCHEMA),
    }
    tables["committed_offsets"] = (
        generator.with_copies(generator.commits(tables["update_log"][0])),
        schemas.COMMIT_SCHEMA,
    )
    for name, (rows, schema) in tables.items():
        pq.write_table(arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


class _EdgeCaseGenerator:
    def __init__(self, source: random.Random):
        self.source, self.pick = source, source.choice

    def rarely(self) -> bool:
        return self.source.random() < 0.12

    def time(self):
        return at(self.pick(BASE_TIME_OFFSETS) + self.pick(JITTER_SECONDS))

    def element(self, **fields: list) -> dict | None:
        return (
            None
            if self.rarely()
            else {
                name: self.pick(values[: self.pick([9, 99])])
                for name, values in fields.items()
            }
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.source.sample(rows, len(rows) // 10) + rows[:1] * 20
        )
        self.source.shuffle(with_duplicates)
        return with_duplicates

    def updates(self) -> list[dict]:
        rows: list[dict] = []
        for seq in self.source.sample(range(10**10), 360):
            update = {
                "record_key": (
                    self.pick(KEYS)
                    if self.source.random() < 0.8
                    else f"k{self.source.randrange(40)}"
                ),
                "topic": self.pick(TOPICS),
                "partition_id": self.pick([0, 0, 1, 3]),
                "record_ts": self.time(),
                "kind": self.pick(
                    [
                        "name",
                        "name",
                        "email",
                        "email",
                        "phone",
                        "phone",
                        "phone",
                        "customer",
                        "fax",
                    ]
                ),
                "customer_id": self.pick(CUSTOMER_IDS),
                "person": self.element(
                    first_name=NAMES, last_name=["Doe", "doe", None]
                ),
                "email": self.element(
                    email_type=CONTACT_TYPES, address=EMAIL_ADDRESSES
                ),
                "phone": self.element(
                    phone_type=CONTACT_TYPES, phone_number=PHONE_NUMBERS
                ),
                "payload_ts": self.pick([None, None, self.time()]),
            }
            if rows and self.source.random() < 0.25:
                original = self.pick(rows)
                update = original | {
                    "record_ts": original["record_ts"]
                    + (at(self.pick(JITTER_SECONDS[:8])) - at(0)) * self.pick([1, -1])
                }
            rows.append(update | {"seq": seq})
        return rows

    def update_body(self) -> str | None:
        if self.source.random() < 0.25:
            return self.pick(MALFORMED_PAYLOADS)
        body = {
            "$type": self.pick(["", "a.b."])
            + self.pick(["Name", "Email", "Phone", "Phone", "Customer"])
            + "Updated",
            "customerId": self.pick([*CUSTOMER_IDS, 12, True]),
            "name": self.element(firstName=NAMES, lastName=NAMES),
            "email": self.element(type=CONTACT_TYPES, email=EMAIL_ADDRESSES),
            "phone": self.element(
                type=CONTACT_TYPES, phoneNumber=[55501, *PHONE_NUMBERS]
            ),
            "timestamp": self.pick(TIMESTAMP_VALUES),
        }
        return self.serialized(body)

    def document(self) -> str | None:
        if self.rarely():
            return self.pick(MALFORMED_PAYLOADS)

        def generate_history(**fields: list) -> list | None:
            indices = range(self.source.randrange(5))
            intervals = (
                {
                    "start": self.pick(TIMESTAMP_VALUES),
                    "end": self.pick(TIMESTAMP_VALUES),
                }
                for _ in indices
            )
            return (
                None
                if self.rarely()
                else [
                    interval | {"element": self.element(**fields)}
                    for interval in intervals
                ]
            )

        body = {
            "$type": "x.Customer360",
            "customerId": self.pick(CUSTOMER_IDS[7:]),
            "name": self.element(firstName=NAMES[:3]),
            "names": generate_history(firstName=NAMES[:3]),
            "emails": generate_history(type=CONTACT_TYPES, email=EMAIL_ADDRESSES),
            "phones": generate_history(phoneNumber=PHONE_NUMBERS),
        }
        return self.serialized(body)

    def serialized(self, body: dict) -> str:
        if self.rarely():
            body[self.pick([*body, "extra"])] = self.pick(
                [[], [None], {}, {"type": []}, "x", 3]
            )
        if self.rarely():
            del body[self.pick(list(body))]
        return json.dumps(body, indent=self.pick([None, 1]), ensure_ascii=self.rarely())

    def log(self, topics: list[str], payload_factory, num_records: int) -> list[dict]:
        offsets = [*range(70), *range(3 * 10**9, 3 * 10**9 + 10)]
        positions = [
            (offset, topic, partition)
            for topic in sorted(set(topics))
            for partition in (0, 1)
            for offset in offsets
        ]
        rows = [
            (*position, self.time(), self.pick(KEYS), payload_factory())
            for position in self.source.sample(positions, num_records)
        ]
        columns = (
            "log_offset",
            "topic",
            "partition_id",
            "record_ts",
            "record_key",
            "payload",
        )
        return [dict(zip(columns, row, strict=True)) for row in rows]

    def requests(self) -> list[dict]:
        routes = ["/name", "/email", "/phone", "/phone", "/phone", "/Phone"]
        return [
            {
                "request_id": request_id,
                "received_at": self.time(),
                "route": self.pick(routes),
                "request_body": self.update_body(),
            }
            for request_id in self.source.sample(range(10**6), 250)
        ]

    def reviews(self) -> list[dict]:
        reviewed_pairs = [
            ("k1", "k2", "abuse"),
            ("k3", None, "abuse"),
            ("nobody", "k4", "abuse"),
            ("a", "b", "Abuse"),
            ("c", "d", None),
        ]
        return [
            {
                "review_id": review_id,
                "phone_digits": "55501",
                "key_a": key_a,
                "key_b": key_b,
                "reviewed_at": at((98 + 2 * review_id) * SECONDS_PER_DAY),
                "verdict": verdict,
            }
            for review_id, (key_a, key_b, verdict) in enumerate(reviewed_pairs)
        ]

    def commits(self, log: list[dict]) -> list[dict]:
        rows, last_offsets = [], {}
        for commit_id in sorted(self.source.sample(range(10**6), 400)):
            record = self.pick(log)
            group_id = self.pick(["profiles"] * 4 + ["Profiles", "audit", ""])
            key = (
                group_id,
                "gone" if self.rarely() else record["topic"],
                record["partition_id"],
            )
            offsets = [record["log_offset"] + delta for delta in (0, 0, 0, 1, -1)] + [
                None,
                -5,
                10**15,
            ]
            last_offsets[key] = (
                last_offsets[key]
                if key in last_offsets and self.source.random() < 0.5
                else self.pick(offsets)
            )
            values = commit_id, *key, last_offsets[key], self.time()
            columns = (
                "commit_id",
                "group_id",
                *schemas.RECORD_ID_COLUMNS,
                "committed_at",
            )
            rows.append(dict(zip(columns, values, strict=True)))
        return rows

    def samples(self) -> list[dict]:
        labels_by_metric = {
            "stream_info": {"application_id": ["app", "app", "other", ""]},
            "jvm_info": {"version": ["17", "21"]},
            "java_lang_runtime_uptime": {},
            "jvm_threads_current": {},
            "process_cpu_seconds_total": {},
            "stream_thread_metrics_commit_total": {},
            "stream_thread_metrics_commit_rate": {},
            "stream_thread_metrics_commit_latency_avg": {},
            "stream_task_metrics_process_total": {},
            "stream_task_metrics_dropped_records_total": {},
            "stream_processor_node_metrics_process_total": {
                "processor_node_id": ["in", "out", None]
            },
            "stream_processor_node_metrics_record_e2e_latency_avg": {},
            "stream_state_metrics": {
                "metric": ["estimate-num-keys", "put-rate"],
                "state_id": ["s", "t"],
            },
            "socket_server_metrics_connections": {"clientSoftwareName": ["java", None]},
            "network_requestmetrics_99thpercentile": {
                "name": ["TotalTimeMs", "Ms"],
                "request": ["Produce"],
            },
        }
        common_labels = {
            "cluster_id": ["main", "main", "main", ""],
            "instance": ["a", "a", "b:1:2", ":3", None],
            "thread_id": ["t", "t1"],
            "task_id": ["0_1", "0_1", "1_2_3", "_", "all", None],
            "task": ["shorter than task_id", None],
        }
        values = [
            0.0,
            0.0,
            1.0,
            2.0,
            2.5,
            3.0,
            4.0,
            5.0,
            6.0,
            7.0,
            90.0,
            -1.0,
            None,
            float("nan"),
            float("inf"),
        ]
        rows = []
        for name, metric_labels in labels_by_metric.items():
            for _ in range(6):
                labels = [
                    (label, self.pick(choices))
                    for label, choices in (common_labels | metric_labels).items()
                ]
                for _ in range(self.pick([1, 15, 40])):
                    seconds = self.pick([3300, 3540, 3600, 7100]) + self.pick(
                        [0, 0, 0.000001, 1.5, 2, 15, 30, 45.25, 60]
                    )
                    shuffled = self.source.sample(labels, len(labels))
                    rows.append(
                        {
                            "metric_name": name,
                            "labels": shuffled,
                            "ts": at(seconds),
                            "sample_value": self.pick(values),
                        }
                    )
        return rows
