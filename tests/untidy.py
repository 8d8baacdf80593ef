"""Generate small input tables dominated by dirty data and edge cases.

All data, including names and malformed strings, is synthetic. Values are sampled from small pools
to produce duplicate keys and timestamp ties, and to cover nearly every branch of every query.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime
from random import Random

from hubsync.settings import ATTRIBUTES, ELEMENTS

ORG_UNITS = ["OuNorth0001", "OuSouth0001", "OuEast00001", "OuWest00001"]
EDGE_CASE_ORG_UNITS = ["", " OuNorth0001", "ounorth0001", "Ou|\\'${x}", "Ouｚ", "Ou😀"]
NAMES = [
    "Ana",
    " ana ",
    "ANA",
    "Éa",
    "éa",
    "",
    " ",
    'Q"o,te\\',
    "two\r\nlines\r",
    "NULL",
    "😀",
]
USER_IDS = [*range(1, 60), 2**40, 2**58]
COURSE_IDS = list(range(1, 9))
EPOCH_SECONDS = [
    0,
    1_600_000_000,
    1_600_001_799,
    1_600_001_800,
    1_607_776_000,
    1_607_776_001,
]
EPOCH_SECONDS += [1_710_000_000, 1_740_000_000]
TIMESTAMPS = [
    "2021-01-10T23:59:59.999",
    "2021-01-11T00:00:00.0",
    "2020-09-13T12:26:40.000",
    "2020-09-13T12:26:40.000000",
    "2024-02-29T08:00:00.123456",
    "2024-10-15T23:59:59.999",
    "2024-10-16T00:00:00.000",
    "2025-03-31T23:59:59.999999",
    "2025-04-01T00:00:00.000",
    "2099-01-01T00:00:00.5",
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "soon",
    "2023-02-29T08:00:00.000",
    "2024-01-01T24:00:00.000",
]
EDGE_CASE_TIMESTAMPS += ["2024-01-01T08:00:00"]
EDGE_CASE_TIMESTAMPS += [
    "2024-01-01 08:00:00.000",
    "2024-01-01T08:00:00.000\n",
    "2024-01-01T08:00:00.1234567",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 7",
    "7\n",
    "-5",
    "007",
    "1.5",
    "1,5",
    "1.",
    "+1",
    "1e3",
    "²",
    "٣",
    "NaN",
]
EDGE_CASE_NUMBERS += [
    "9" * 18,
    "9223372036854775807",
    "9223372036854775808",
    "0" * 25 + "1",
]
DATA_ELEMENTS = [
    "DeVisits001",
    "DeBirths001",
    "DeTwinName1",
    "DeTwinName2",
    "DeIdColumn1",
]
EDGE_CASE_DATA_ELEMENTS = [None, "", "unnamed", "UNNAMED", "De.`dotted`"]
MONTHLY_PERIODS = [
    f"{year}{month:02d}" for year in (2023, 2024, 2025) for month in range(1, 13)
]
EDGE_CASE_PERIODS = [
    "202413",
    "202400",
    "2024W7",
    "2024",
    " 202410",
    "202410\n",
    "201912",
]
CATEGORY_OPTION_COMBOS = ["CocDefault0", "CocDefault1", "CocDefault4", "CocDefault5"]
PROGRAMS = ["PrgLearning", "PrgCourses1", "PrgVisits01", "PrgQuiet001"]
COUNTRIES = ["ALDORIA", "BREVANA", "CORMAVI"]
MALFORMED_RESPONSE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    "<html>Please sign in</html>",
    "{}",
    '{"dataValues":null}',
    '{"dataValues":[]}',
    '{"dataValues":{"value":"1"}}',
    '{"dataValues":[{"value":"1"},null]}',
    '{"dataValues":[{"value":"1"},2]}',
    '{"datavalues":[{"value":"1"}]}',
    '{"dataValues":[{"value":"1"}]',
    '{"dataValues":[{"value":"1"}]}{"dataValues":[{"value":"1"}]}',
    '{"dataValues":[{"value":"1"}]},{}',
    '{"dataValues":[{"value":"1"}]}] and more',
    "{'dataValues':[{'value':'1'}]}",
    '[{"dataValues":[{"value":"1"}]}]',
]


class _RandomDataGenerator(Random):
    def mostly(self, common_values: list, edge_cases: list):
        return self.choice(edge_cases if self.random() < 0.2 else common_values)

    def user(self) -> int:
        return self.mostly(USER_IDS, [1, 2, 999])

    def unit(self) -> str:
        return self.mostly(ORG_UNITS[:2], ORG_UNITS + EDGE_CASE_ORG_UNITS)

    def time(self) -> str:
        return self.mostly(TIMESTAMPS, EDGE_CASE_TIMESTAMPS)

    def entries(self, key_field: str, values: dict) -> list[dict] | None:
        """Generate a key/value list with some missing, duplicate, null or unknown entries."""
        entries = [
            {key_field: name, "value": value}
            for name, value in values.items()
            if self.random() < 0.93
        ]
        for _ in range(self.mostly([0], [1, 3])):
            name = self.choice([*values, *EDGE_CASE_DATA_ELEMENTS])
            extra_entry = self.mostly(
                [{key_field: name, "value": self.choice(EDGE_CASE_NUMBERS)}], [None]
            )
            entries.insert(self.randint(0, len(entries)), extra_entry)
        return entries if self.random() < 0.96 else self.choice([None, []])


def _get_user_org_unit(user_id: int) -> str:
    return ORG_UNITS[user_id % 2]


def _get_user_name(user_id: int) -> str:
    return NAMES[user_id % len(NAMES)]


def _generate_catalog(rng: _RandomDataGenerator) -> list[dict]:
    course_names = [
        "a-Med-b",
        "a-mGT-b",
        "-Mgt-MED-",
        "a-Méd-b",
        None,
        "x-Med-",
        "x-Med-",
        "y -Mgt- ",
    ]
    item_names = [
        "Pre-test",
        "pré test",
        "Pré 1",
        "Post",
        "Pre and Post",
        "x post",
        "Pretest",
        "PRE",
    ]
    item_names += ["pre_test", "épre", "Prè", "post2", "Post́", "pre²", None, "a|b\\N"]
    rows_by_kind = {
        "cohort": [
            {"idnumber": org_unit}
            for org_unit in [*ORG_UNITS, ORG_UNITS[0], None, *EDGE_CASE_ORG_UNITS]
        ],
        "course": [
            {"name": name, "category": category}
            for name, category in zip(course_names, [1, 2, 3, 1, 2, 54, 99, None])
        ],
        "category": [{"name": name} for name in ("Care", None, "Money")],
        "grade_item": [
            {
                "name": rng.mostly(item_names[:6], item_names),
                "courseid": rng.mostly(COURSE_IDS, [None, 99]),
            }
            for _ in range(24)
        ]
        + [{"name": name, "courseid": 1} for name in item_names],
        "enrol": [{"courseid": course_id} for course_id in [*COURSE_IDS, 1, None, 99]],
        "template": [{"name": "Gold"}, {"name": None}],
        "quiz": [{"name": "Quiz"}, {"name": None}],
        "course_module": [
            {
                "courseid": course_id,
                "module": rng.mostly([18], [3, None]),
                "instance": rng.randint(1, 3),
            }
            for course_id in [*COURSE_IDS, *COURSE_IDS, None]
        ],
    }
    catalog_rows = [
        {"id": n, "kind": kind, **row}
        for kind in rows_by_kind
        for n, row in enumerate(rows_by_kind[kind], 1)
    ]
    return [*catalog_rows, {"id": 54, "kind": "category", "name": "Trials"}]


def _generate_lms_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    users = [
        {
            "id": user_id,
            "firstname": _get_user_name(user_id),
            "lastname": _get_user_name(user_id // 3),
            "timecreated": rng.mostly([1_600_000_000], EPOCH_SECONDS),
            "lastaccess": rng.choice(EPOCH_SECONDS),
            "deleted": rng.mostly([0], [0, 1, 2]),
            "gender": rng.mostly(["1"], ["2", None, "F", " 1"]),
            "cadre": rng.mostly(
                ["In-Charge"], [None, "unassigned", "Nurse ", "😀" * 101, ""]
            ),
            "program_stage": rng.mostly(
                ["Intensive"], ["Certified", "unassigned", None, "Active"]
            ),
            "is_sister": rng.mostly([0], [1, 2, None]),
        }
        for user_id in USER_IDS
    ]
    cohort_memberships = [
        {
            "userid": user_id,
            "cohortid": rng.mostly([user_id % 2 + 1], [None, *range(1, 14)]),
        }
        for user_id in USER_IDS + rng.sample(USER_IDS, 12)
        if rng.random() < 0.95
    ]
    enrolments = [
        {"userid": rng.user(), "enrolid": rng.randint(1, 12)} for _ in range(300)
    ]
    grades = [0.0, -0.0, 5.0, 7.5, 11.0, -1.0, 1e9, None, float("nan"), float("inf")]
    return {
        "lms_users": users,
        "lms_catalog": _generate_catalog(rng),
        "lms_memberships": [
            {"id": n, "kind": kind, "timecreated": rng.choice(EPOCH_SECONDS), **row}
            for kind, rows in (
                ("cohort", cohort_memberships),
                ("enrolment", enrolments),
            )
            for n, row in enumerate(rows)
        ],
        "lms_grades": [
            {
                "id": n,
                "userid": rng.user(),
                "itemid": rng.randint(1, 42),
                "rawgrade": rng.mostly([5.0, 7.5], grades),
                "rawgrademax": rng.mostly(
                    [10.0], [0.0, -0.0, 7.0, 1e-320, float("nan")]
                ),
                "timemodified": rng.mostly(EPOCH_SECONDS, [None]),
            }
            for n in range(700)
        ],
        "lms_completions": [
            {
                "id": n,
                "userid": rng.user(),
                "coursemoduleid": rng.randint(1, 18),
                "completionstate": rng.choice([0, 0, 1, 2, 3, -1]),
                "timemodified": rng.choice(EPOCH_SECONDS)
                + rng.choice([0, 0, 1799, 3598, -1800]),
            }
            for n in range(500)
        ],
        "lms_certificates": [
            {
                "id": n,
                "userid": rng.user(),
                "courseid": rng.mostly(COURSE_IDS, [None, 99]),
                "templateid": rng.randint(1, 3),
                "timecreated": rng.choice(EPOCH_SECONDS),
            }
            for n in range(200)
        ],
    }


def _generate_tracked_entity(
    rng: _RandomDataGenerator, entity_index: int, user_id: int
) -> dict:
    profile = {
        "user_id": rng.mostly(
            [str(user_id)],
            [f"00{user_id}", f"00{user_id}", f"-{user_id}", "0", "x", None],
        ),
        "first_name": rng.mostly([_get_user_name(user_id)], [*NAMES, None]),
        "last_name": _get_user_name(user_id // 3),
        "gender": "MALE",
        "position": "IN_CHARGE",
        "phase": "ACTIVE",
        "is_sister": "NO",
    }
    program_owner_variants = [
        [],
        [None],
        [{"org_unit": None}],
        [{"org_unit": rng.unit()}, {"org_unit": _get_user_org_unit(user_id)}],
    ]
    return {
        "tracked_entity": f"Te{entity_index}",
        "tracked_entity_type": rng.mostly(
            ["TypeLearner"], ["TypeLearner", "TypePatient"]
        ),
        "created_at": rng.time(),
        "updated_at": rng.time(),
        "org_unit": rng.mostly([_get_user_org_unit(user_id)], ORG_UNITS),
        "inactive": rng.choice([True, False, None]),
        "deleted": rng.mostly([False], [None, None, True]),
        "program_owners": rng.choice([None, *program_owner_variants]),
        "attributes": rng.entries(
            "attribute", {ATTRIBUTES[c]: v for c, v in profile.items()}
        ),
    }


def _generate_event_version(
    rng: _RandomDataGenerator, event_index: int, program: str, entity_index: int
) -> dict:
    user_id = USER_IDS[entity_index]
    values = {
        "user_id": rng.mostly([str(user_id)], [*EDGE_CASE_NUMBERS, "999"]),
        "first_name": _get_user_name(user_id),
        "last_name": _get_user_name(user_id // 3),
        "course_id": rng.mostly(["1", "2", "01"], [*EDGE_CASE_NUMBERS, "4", "5"]),
        "course_stage": rng.mostly(["PRE_TEST", "POST_TEST"], ["", None]),
        "module": rng.mostly(["1"], ["2", *EDGE_CASE_NUMBERS]),
        "score": rng.mostly(["50", "75.00"], EDGE_CASE_NUMBERS),
        "category": "MEDICAL",
        "certificate_issued": rng.choice(["true", "false", "True"]),
        "completion_status": rng.choice(["0", "1"]),
    }
    synced_values = {ELEMENTS[column]: value for column, value in values.items()}
    non_lms_values = {
        data_element: rng.choice(["007", "12", None]) for data_element in DATA_ELEMENTS
    }
    data_values = rng.entries(
        "data_element", synced_values if program in PROGRAMS[:2] else non_lms_values
    )
    return {
        "event": f"Ev{event_index}",
        "status": rng.choice(["ACTIVE", None]),
        "program": program,
        "program_stage": "StgAnyStage",
        "enrollment": rng.mostly([f"En{entity_index}"], [None, "En1", "gone"]),
        "tracked_entity": rng.mostly([f"Te{entity_index}"], [None, "", "Te1"]),
        "org_unit": rng.mostly(
            [_get_user_org_unit(user_id)], ORG_UNITS + EDGE_CASE_ORG_UNITS
        ),
        "org_unit_name": rng.choice([*NAMES, None]),
        "occurred_at": rng.mostly(TIMESTAMPS, [None, *EDGE_CASE_TIMESTAMPS]),
        "created_at": rng.time(),
        "updated_at": rng.time(),
        "deleted": rng.mostly([False], [None, True]),
        "data_values": None if program == "PrgQuiet001" else data_values,
    }


def _generate_tracker_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    entity_user_ids = USER_IDS + [rng.user() for _ in range(25)]
    event_versions = {}
    for event_index in range(900):
        program = rng.mostly(PROGRAMS[:2], [*PROGRAMS, "PrgVisits01", "PrgUnknown1"])
        entity_index = rng.randrange(len(USER_IDS))
        for _ in range(rng.mostly([1], [2, 4])):
            version = _generate_event_version(
                rng, event_index, rng.mostly([program], PROGRAMS), entity_index
            )
            event_versions[version["event"], version["updated_at"]] = version
    event_rows = [
        *event_versions.values(),
        *rng.sample(list(event_versions.values()), 60),
    ]
    rng.shuffle(event_rows)
    enrolled_entity_indices = [
        *range(len(entity_user_ids)),
        *rng.sample(range(len(entity_user_ids)), 15),
    ]
    return {
        "tracked_entities": [
            _generate_tracked_entity(rng, n, user_id)
            for n, user_id in enumerate(entity_user_ids)
        ],
        "tracker_events": event_rows,
        "tracker_enrollments": [
            {
                "enrollment": f"En{enrollment_index}",
                "tracked_entity": f"Te{entity_index}",
                "org_unit": rng.mostly(
                    [_get_user_org_unit(entity_user_ids[entity_index])],
                    ORG_UNITS + EDGE_CASE_ORG_UNITS,
                ),
                "program": rng.mostly(["PrgLearning"], PROGRAMS),
                "status": rng.mostly(["ACTIVE"], ["COMPLETED", None]),
                "enrolled_at": rng.mostly(
                    ["2020-09-13T12:26:40.000"], [None, *TIMESTAMPS]
                ),
            }
            for enrollment_index, entity_index in enumerate(enrolled_entity_indices)
        ],
    }


def _generate_response(rng: _RandomDataGenerator, response_id: int) -> dict:
    entries = [
        {
            "dataElement": rng.mostly(
                DATA_ELEMENTS[:2], DATA_ELEMENTS + EDGE_CASE_DATA_ELEMENTS
            ),
            "period": rng.mostly(
                ["202409", "202502"], MONTHLY_PERIODS + EDGE_CASE_PERIODS
            ),
            "orgUnit": rng.unit(),
            "categoryOptionCombo": rng.mostly(CATEGORY_OPTION_COMBOS, [None, ""]),
            "value": rng.mostly(
                ["1", "2", "0.25"], [*EDGE_CASE_NUMBERS, "CocDefault1"]
            ),
            "comment": rng.choice([*NAMES, DATA_ELEMENTS[0]]),
            "deleted": rng.mostly([False], [True, None]),
            "Value": "miscased",
            "extra": {"dataValues": [{"value": "nested"}]},
        }
        for _ in range(rng.randint(1, 25))
    ]
    sparse_entries = [
        dict(rng.sample(list(entry.items()), rng.mostly([9], [0, 7])))
        for entry in entries
    ]
    body = json.dumps(
        {"paging": False, "dataValues": sparse_entries}, indent=rng.choice([None, 1])
    )
    is_malformed = response_id < len(MALFORMED_RESPONSE_BODIES)
    return {
        "response_id": response_id,
        "country": rng.mostly(COUNTRIES, ["ESKOVA", "NOWHERE"]),
        "fetched_at": datetime.fromtimestamp(rng.choice(EPOCH_SECONDS), UTC),
        "status": (
            200 if is_malformed else rng.mostly([200], [None, 401, 403, 500, 204])
        ),
        "body": MALFORMED_RESPONSE_BODIES[response_id] if is_malformed else body,
    }


def _generate_facility_values(rng: _RandomDataGenerator) -> list[dict]:
    rows_by_key = {}
    for _ in range(700):
        key = {
            "data_element": rng.mostly(
                DATA_ELEMENTS[:2], [*DATA_ELEMENTS, "", "unnamed"]
            ),
            "period": rng.mostly(MONTHLY_PERIODS, EDGE_CASE_PERIODS),
            "org_unit": rng.mostly(
                ORG_UNITS[:2],
                [*ORG_UNITS, *EDGE_CASE_ORG_UNITS, "Deep19", "Loop2", "Tail"],
            ),
            "category_option_combo": rng.mostly(
                CATEGORY_OPTION_COMBOS[:1], CATEGORY_OPTION_COMBOS
            ),
        }
        rows_by_key[tuple(key.values())] = key | {
            "value": rng.mostly(
                ["1", "2", "3", "4.5", "2", "3", "40"], EDGE_CASE_NUMBERS[:14]
            ),
            "created": rng.mostly(TIMESTAMPS, [None, *EDGE_CASE_TIMESTAMPS]),
            "followup": rng.choice([True, False, None]),
        }
    return [*rows_by_key.values(), *rng.sample(list(rows_by_key.values()), 40)]


def _metadata() -> list[dict]:
    def build_references(
        org_units: list | None, data_elements: list | None = None
    ) -> dict:
        return {
            "organisation_units": org_units
            and [None, *({"id": uid} for uid in org_units)],
            "elements": data_elements
            and [None, *({"data_element": {"id": uid}} for uid in data_elements)],
        }

    def build_options(*codes: str | None) -> dict:
        return {
            "options": [
                None,
                *({"id": "Op", "code": code, "name": None} for code in codes),
            ]
        }

    parents = {
        "Top": None,
        ORG_UNITS[0]: "Deep19",
        ORG_UNITS[1]: "Top",
        ORG_UNITS[2]: "PrgVisits01",
    }
    parents |= {
        f"Deep{level}": f"Deep{level - 1}" if level else "Top" for level in range(20)
    }
    parents |= {
        "Loop1": "Loop2",
        "Loop2": "Loop3",
        "Loop3": "Loop1",
        "Tail": "Loop1",
        "Own": "Own",
    }
    element_names = ["Visits `no.` ${x}'s", "unnamed (x)", "École", "éCOLE", "Event_ID"]
    sample_org_units = [*ORG_UNITS[:3], ORG_UNITS[0], None, ""]
    all_elements = DATA_ELEMENTS + EDGE_CASE_DATA_ELEMENTS
    with_registration = {"program_type": "WITH_REGISTRATION"}
    objects_by_kind = {
        "org_unit": {
            org_unit: {"name": f"Unit / {org_unit}", "parent": parent}
            for org_unit, parent in parents.items()
        },
        "data_element": {
            data_element: {"name": name}
            for data_element, name in zip(DATA_ELEMENTS, element_names)
        },
        "combo": {"CocDefault0": {}},
        "program": {
            "PrgLearning": {
                "code": "a/b é",
                **with_registration,
                **build_references([*sample_org_units, EDGE_CASE_ORG_UNITS[3]]),
            },
            "PrgCourses1": {
                "code": "a/b é",
                **build_references([*ORG_UNITS[:2], ORG_UNITS[3], ""]),
            },
            "PrgVisits01": {**with_registration, **build_references(None)},
            "PrgQuiet001": {"code": "", **build_references([])},
            "PrgUnused01": {},
        },
        "data_set": {
            "SetOne": build_references(
                sample_org_units, [*all_elements, DATA_ELEMENTS[0]]
            ),
            "setone": build_references(ORG_UNITS[:1], DATA_ELEMENTS[:1]),
            "Set/NoUnits": build_references([], DATA_ELEMENTS),
            "SetNoElements": build_references(ORG_UNITS, None),
        },
        "option_set": {
            "OptCourses1": build_options("001", "2 ", "x", None, "4", "4"),
            "OptEmpty001": {"options": []},
            "Opt=Twin": build_options("1"),
        },
        "country": {
            "ALDORIA": build_references(
                sample_org_units, [*all_elements, DATA_ELEMENTS[0], "DeUnknown01"]
            ),
            "BREVANA": build_references(ORG_UNITS, DATA_ELEMENTS[:2]),
            "CORMAVI": build_references(ORG_UNITS[:1], DATA_ELEMENTS),
            "ESKOVA": build_references(None, []),
        },
    }
    return [
        {"id": object_id, "kind": kind, "name": "Same name", **fields}
        for kind, objects in objects_by_kind.items()
        for object_id, fields in objects.items()
    ]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables deterministically from the given seed."""
    rng = _RandomDataGenerator(seed)
    return {
        **_generate_lms_tables(rng),
        **_generate_tracker_tables(rng),
        "national_responses": [
            _generate_response(rng, response_id) for response_id in range(110)
        ],
        "facility_values": _generate_facility_values(rng),
        "hub_metadata": _metadata(),
    }
