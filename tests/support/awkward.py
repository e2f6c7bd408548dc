"""Generate edge-case source tables. All names, messages and documents are synthetic.

Values have low cardinality, so ties and duplicates are common. Any column may be null, timestamps
fall on or near reporting window boundaries, and keys are skewed so that one value accounts for a
third of each table.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support.tables import CENTRE_FACILITY_ID, at, landed, workbook

NBSP = "\N{NO-BREAK SPACE}"
EDGE_DAYS = """
    2026-01-01 2026-01-18 2026-02-17 2026-03-08 2026-03-19 2026-04-01 2026-04-02 2026-05-29
    2026-06-01 2026-06-11 2026-06-12 2026-06-16 2026-06-17 2026-06-18 2026-06-21 2026-06-22
    2026-07-02 2026-07-11 2025-06-01 2025-09-01 2024-01-01 1970-01-01
""".split()
BUSY_DAYS = ["2026-06-28", "2026-06-29", "2026-06-30", "2026-07-01"]
SECONDS = [
    0,
    0,
    0,
    -1,
    1,
    -0.25,
    0.5,
    59,
    60,
    179,
    180,
    390,
    -300,
    -301,
    1200,
    21600,
    21601,
]
MODALITIES = ["CT", "MRI", "XR", "MMG", "FLG", "ct"]
CODES = ["33", "34", "427", "5", "05", "100", "n/a", ""]
DEVICES = ["SCAN_C1", "SCAN_M2", "", *(f"D{n}" for n in range(12))]
NAMES = ["North", "north", "Юг", "", "Zed \N{GRINNING FACE}", "Zed \N{FULLWIDTH TILDE}"]
COMMENTS = ["", ' "" ', f'a "b"{NBSP} c\r\n', "x;y \\ z", "\N{EM SPACE}long " * 300]
FACILITIES = [CENTRE_FACILITY_ID, *range(1, 30)]


class RandomDataGenerator(random.Random):
    def pick(self, values):
        """Return a random element of `values`, or None with 6% probability."""
        return None if self.random() < 0.06 else self.choice(values)

    def key(self, cardinality):
        return 0 if self.random() < 1 / 3 else self.randrange(cardinality)

    def number(self, cardinality):
        return self.pick([self.key(cardinality)])

    def text_key(self, prefix, number):
        return self.pick([f"{prefix}{10000 + number}"] * 25 + [""])

    def moment(self):
        day = at(self.choice(self.choice([EDGE_DAYS, BUSY_DAYS])))
        return self.near(day + timedelta(hours=self.choice([-3, -3, 0, 2.5, 9])))

    def near(self, time):
        return time + timedelta(seconds=self.choice(SECONDS))

    def time(self):
        return self.pick([self.moment()])

    def day(self):
        return self.pick([self.moment().date()])

    def fields(self, **values):
        """Build a JSON object from candidate values, randomly omitting some fields."""
        return {
            name: self.pick(pool)
            for name, pool in values.items()
            if self.random() > 0.04
        }

    def document(self, content):
        """JSON text that is now and then cut off, followed by junk, or something else."""
        text = json.dumps(content, ensure_ascii=self.random() < 0.5)
        malformed = [
            text[: self.randrange(len(text))],
            text[:-1],
            text + "}",
            "null",
            "[1]",
            "",
        ]
        return self.choice(malformed) if self.random() < 0.1 else text

    def rows(self, count, make_row):
        rows = [make_row(self) for _ in range(count)]
        return rows + self.choices(rows, k=count // 10)


def _random_study(dice):
    number = dice.key(400)
    uid = number if dice.random() < 0.9 else number + 1
    return {
        "accession_number": dice.text_key("A", number),
        "study_uid": dice.text_key("u", uid),
    }


def _random_site(dice):
    return {
        "patient_id": dice.number(12),
        "conduct_date": dice.time(),
        "conduct_mo_name": dice.pick(NAMES),
        "conduct_mu_name": dice.pick(NAMES),
        "device_type": dice.pick(MODALITIES),
        "ae_title": dice.pick(DEVICES),
        "payment_source": dice.pick(["insurance", "private", ""]),
    }


def _random_exam(dice):
    return {
        **_random_study(dice),
        **_random_site(dice),
        "assignment_conduct_id": dice.choice([-5, 2**62]) + dice.randrange(50),
        "assignment_id": dice.number(200),
        "assignment_status": dice.pick(["done", "Done", "awaiting"]),
        "assignment_mu_id": dice.pick([*FACILITIES, 99]),
        "assignment_mu_name": dice.pick(
            ["ONCO 1", "Onco 1", "Zurmal Blood Centre", "Other"]
        ),
        "research_id": dice.pick([33, 34, 427, *range(8)]),
        "research_name": dice.pick(NAMES),
        "research_subtype_name": dice.pick(NAMES),
        "patient_age": dice.pick([0, 17, 18, 70, 2**40]),
        "patient_birth_date": dice.pick(
            [date(1900, 1, 1), date(1969, 12, 31), date(2020, 2, 29)]
        ),
        "is_contrast": dice.pick([True, False]),
        "dose_msv": dice.pick([0.0, 1.5, float("nan"), float("inf")]),
    }


def _random_conclusion(dice):
    start = dice.moment()
    return {
        **_random_study(dice),
        **_random_site(dice),
        "patient_gender": dice.pick(["F", "M"]),
        "assignment_describe_start_date": dice.pick([start]),
        "assignment_result_doc_created_date": dice.pick(
            [dice.near(start)] * 5 + [dice.moment()]
        ),
        "assignment_describe_mu_id": dice.pick([CENTRE_FACILITY_ID] * 6 + [1]),
        "assignment_status": dice.pick(["done"] * 6 + ["cancelled"]),
        "assessment_result_type_code": dice.pick([1, 1, 2, 3]),
        "assignment_result_emp_id": dice.number(10),
        "assignment_result_emp_fio": dice.pick([*NAMES, "Test Account"]),
        "assignment_result_emp_job_execution_id": dice.number(10),
        "diagnostic_code": dice.pick(CODES),
        "diagnostic_name": dice.pick(NAMES),
        "diag_code": dice.pick(["Z00", "z01", "м54.5", "C50", ""]),
        "body_part": dice.pick(["chest", "knee"]),
        "conduct_district_name": dice.pick(NAMES),
    }


def _random_task(dice):
    feed = dice.choice(["hold", "queue", "task", "referral"] * 4 + ["trauma", "Hold"])
    return {
        "accession_number": dice.text_key("A", dice.key(400)),
        "feed": feed,
        "created_at": dice.time(),
        "ended_at": dice.choice([None, dice.time(), dice.time()]),
        "status": dice.pick(NAMES),
        "action_code": dice.pick(["ADD_ASSIGNMENT"] * 4 + ["DEL_ASSIGNMENT"]),
        "reading_type_code": dice.pick(["FIRST", "SECOND"]),
        "cito": dice.pick(["0", "1"]),
        "ae_title": dice.pick(DEVICES),
        "assignment_id": dice.number(200),
        "job_execution_id": dice.number(10),
        "job_name": dice.pick(NAMES),
        "comments": dice.pick(COMMENTS),
    }


def _random_ai_report(dice):
    ready_at = dice.moment()

    def format_variants(time):
        return [
            f"{time:%Y-%m-%d %H:%M:%S}",
            f"{time:%Y-%m-%dT%H:%M:%S.%f}Z",
            f"{time + timedelta(hours=3):%Y-%m-%dT%H:%M:%S}+03:00",
            f"{time - timedelta(minutes=30):%Y-%m-%dT%H:%M:%S}-00:30",
            f"{time:%Y-%m-%dT%H:%M}:60.5+05:45",
            dice.choice(
                ["2026-02-30T10:00:00", "2026-06-30", "2026-06-30T24:00:00", "", "soon"]
            ),
        ]

    uid = [dice.text_key("u", dice.key(400))]
    models = [1150, 1253, 7, 7, 2**40, 1.5]
    result = dice.fields(
        norma=[1, 1, "1", 0, ""], modelId=models, error=[""] * 9 + ['no "x"']
    )
    tracking = dice.fields(
        studyUid=uid,
        modelId=models,
        pumStudyReadyForAiTime=format_variants(ready_at),
        pumReportSentTime=format_variants(dice.near(ready_at)),
        pumReportLatestDicomInstanceTime=format_variants(dice.near(ready_at)),
    )
    payload = dice.fields(studyIUID=uid, aiResult=[result] * 20 + ["none"])
    return {
        "app_source": dice.pick(["CDS"] * 8 + ["cds"]),
        "raw_data": dice.pick([dice.document(payload)] * 12 + ["null"]),
        "computed_data": dice.pick([dice.document(tracking)]),
    }


def _random_viewer_event(dice):
    actions = [
        "AUTO_LOAD",
        "AUTO_GRID",
        "MANUAL_LOAD",
        "VIEW_START",
        "VIEW_END",
        "VIEW_ENLARGE",
    ]
    series = [
        "1.2.1003.1",
        "7.",
        "1.0009999.x",
        "1.10000.1",
        "1.0.1",
        "1.+5.1",
        "1. 5.1",
        "12",
        "",
    ]
    return {
        "study_iuid": dice.text_key("u", dice.key(420)),
        "series_iuid": dice.pick(series),
        "opened_at": dice.time(),
        "modality": dice.pick(["CT", "CT_ASMT", "MR", "ASMT", "DX", "MG", "SR", ""]),
        "procedure_name": dice.pick([f"AI_{action}" for action in actions] + [""]),
        "access_method": dice.pick(
            ["AUTO_LOAD", "AUTO_GRID", "MANUAL_LOAD", "SCROLL", "", "LINK"]
        ),
    }


def _random_status_change(dice):
    return {
        "event_id": f"e{dice.key(300)}",
        "patient_id": dice.number(12),
        "medical_employee_job_info_id": dice.number(10),
        "change_time": dice.time(),
        "status": dice.pick(
            ["CREATED", "RUNNING", "RUNNING", "DEFERRED", "COMPLETED", ""]
        ),
    }


def _random_benefit(dice):
    return {
        "patient_id": dice.number(40),
        "start_date": dice.day(),
        "end_date": dice.day(),
        "benefit_short_name": dice.pick(NAMES),
        "benefit_code": dice.pick(["940", "941"] * 5 + ["0940"]),
        "patient_status_id": dice.pick(["11"] * 9 + ["20"]),
        "status_llo_id": dice.pick(["4"] * 9 + ["2"]),
    }


def _random_staff_row(dice):
    days = [date(2020, 1, 1), date(2022, 12, 31), date(2023, 1, 1), date(2025, 5, 5)]
    return {
        "medical_employee_id": dice.number(12),
        "record_type": dice.choice(["employee", "job", "roster"]),
        "doctor_id": dice.number(10),
        "fio": dice.pick(NAMES),
        "sdate": dice.pick(days),
        "edate": dice.pick([*days, date(2099, 12, 31), date(2299, 12, 31)]),
        "cur": dice.pick([0, 1]),
        "department": dice.pick(NAMES),
        "rate": dice.pick([0.0, 0.25, 1.0, -0.5]),
        "done_hours": dice.pick([None, 0.0, 80.0, 54.6]),
        "monthly_hours": dice.pick([None, 0.0, 148.0, 162.8, 170.0]),
        "start_work": dice.pick(
            [date(2026, 6, 30), date(2026, 5, 31), date(2025, 6, 1)]
        ),
        "all_days": dice.pick([0, 10, 21]),
        "days_done": dice.pick([0, 8, 14]),
        "sick": dice.pick([0, 0, 0, 1]),
        "recipient_id": dice.pick([0, 5, 6, 7]),
    }


def _random_facilities(dice):
    """Build a 20-node chain, a cycle with a tail, and null, unknown or self-referencing parents."""
    parents = {n: n - 1 for n in range(1, 21)} | {
        21: 22,
        22: 23,
        23: 21,
        24: 23,
        25: None,
    }
    return [
        {
            "lpu_id": facility,
            "main_lpu_id": parents.get(facility, CENTRE_FACILITY_ID),
            "lpu_short_name": dice.pick(NAMES[:3]),
            "main_lpu_short_name": dice.pick(NAMES),
        }
        for facility in FACILITIES
    ]


def _random_tariffs(dice):
    return [
        {
            "diagnostic_code": code,
            "service_type": dice.choice(NAMES),
            "anatomical_areas": dice.randint(1, 3),
            "coefficient": Decimal(dice.randrange(100, 90000)) / 100,
            "valid_from": start,
            "valid_to": dice.choice([None, date(2026, 6, 1), date(2026, 6, 29)]),
        }
        for code in CODES[:5]
        for start in (date(2020, 1, 1), date(2026, 6, 1))
    ]


def _random_chat_messages(dice):
    answers = ["1", "2", "3", "4", f"{NBSP}1\n", "0", "5", "11"] * 4
    noise = [
        "",
        " ",
        None,
        "thanks",
        "1 #bot ",
        "A10001 [USER=5]",
        "[/USER] 1",
        "[USER=] 10002",
    ]
    messages = []
    for message_id in range(900):
        prefixes = ["A", "A", "A", "", "a", "\N{CYRILLIC CAPITAL LETTER A}", "B"]
        studies = [f"{dice.choice(prefixes)}{10000 + dice.key(400)}" for _ in range(3)]
        mention = dice.choice([",", NBSP, ", \n"]).join(studies[: dice.randint(1, 3)])
        messages.append(
            {
                "message_id": 2**53 + message_id,
                "chat_id": dice.key(4),
                "sent_at": at("2026-06-29") + timedelta(hours=message_id // 10),
                "message_text": dice.choice([*answers, *noise, *[mention] * 7]),
            }
        )
    return messages + dice.choices(messages, k=90)


def _random_crm_item(dice):
    def make_id_variants(*ids):
        id_ = dice.choice([*ids, 999])
        return [id_, str(id_), [id_], [dice.choice(ids), None, str(id_)], [], [None]]

    dates = ["2026-01-01", "2026-03-08T02:30:00+03:00", "2026-06-07T23:59:59-05:00"] * 3
    dates += ["2025-12-31T23:59:59+00:00", "2026-02-30", "soon", ""]
    texts = [*COMMENTS[:4], "true", "[1, 2]", 2.5, 3.0, [" a", None, True]]
    return dice.fields(
        id=[dice.key(150), str(dice.key(150))] * 4 + ["x"],
        stageId=["MET", "SENT", "SENT", "NEW", "Reference"],
        sourceId=["SENT", "WEB"],
        createdBy=make_id_variants(1, 2, 3),
        assignedById=make_id_variants(1, 2, 3),
        ufEmployee=make_id_variants(1, 2, 3),
        ufDoctors=make_id_variants(1, 2, 3),
        ufKind=make_id_variants(11, 11, 12),
        ufDirection=make_id_variants(21, 21, 21, 22)[:4],
        ufReason=make_id_variants(11),
        ufUrgent=[True, False],
        ufRehired=[True, False],
        **dict.fromkeys(
            ["title", "ufText", "ufNote", "ufDepartment", "ufGrounds"], texts
        ),
        **dict.fromkeys(["createdTime", "ufReceived", "ufLeaveDate"], dates),
    )


def _random_crm_dictionaries(dice):
    def make_enum_field(is_multiple, **labels):
        items = [{"ID": code[1:], "VALUE": label} for code, label in labels.items()]
        return {"type": "enumeration", "isMultiple": is_multiple, "items": items}

    for version in ("old", "new"):
        fields = {
            "createdBy": {"type": "user", "isMultiple": False},
            "assignedById": {"type": "user"},
            "ufEmployee": {"type": "employee", "isMultiple": False},
            "ufDoctors": {"type": "employee", "isMultiple": True},
            "ufKind": make_enum_field(
                True, _11=f"No repeat, {version}", _12="Repeat complaint"
            ),
            "ufDirection": make_enum_field(False, _21="Reading", _22="Billing"),
        }
        statuses = [("STAGE", "MET", "Methods"), ("STAGE", "SENT", "Answered")]
        statuses += [("SOURCE", "SENT", f"Post, {version}"), ("DEAL", "NEW", "Methods")]
        keys = ("ENTITY_ID", "STATUS_ID", "NAME")
        yield "crm_fields", {"result": {"fields": fields}}
        yield "crm_statuses", {
            "result": [dict(zip(keys, status)) for status in statuses]
        }
        yield "crm_fields", {"error": "rate limit"}
    for _ in range(4):
        names = dict.fromkeys(
            ["LAST_NAME", "NAME", "SECOND_NAME"], ["", "", "Ann", "Ли"]
        )
        users = [dice.fields(ID=["1", "2", 3], **names) for _ in range(4)]
        yield "crm_users", dice.document({"result": users})


def _random_ticket(dice):
    times = ["2026-01-01T00:30:00.999+0300", "2026-03-08T02:30:00.000-0530"] * 4
    times += [
        "2025-12-31T23:30:00.000-0100",
        "2026-02-30T00:00:00.000+0000",
        "2026-05-05",
        "",
    ]
    objects = "status previousStatus statusType resolution project priority assignee createdBy"
    return dice.fields(
        key=[dice.text_key("HELP-", dice.key(80))],
        summary=COMMENTS[:4],
        tags=[[], ["a", None], ["b"]],
        Line=["L1", [], ["L1", "L2"], "['L1', 'L3']", "[]", "[soon]", "[1] or [2]", ""],
        commentWithExternalMessageCount=[0, 3],
        commentWithoutExternalMessageCount=[0, 2**40],
        **dict.fromkeys(
            "createdAt updatedAt resolvedAt statusStartTime deadline".split(), times
        ),
        **dict.fromkeys(
            objects.split(), [{"display": "Open"}, {"display": "Юг"}, {}, "plain"]
        ),
    )


def _random_grid(dice):
    days = [f"{day:02d}.06.2026" for day in (10, 24, 25, 29, 30, 30, 30)]
    days += ["01.07.2026 ", "31.06.2026", "1.7.2026", "Total"]
    cells = ["", "7", f"4{NBSP}817", "2 409", "-3", "n/a", "1.5", None]

    def make_row():
        return [dice.choice(days), *dice.choices(cells, k=12)][
            : dice.choice([0, 1, 4, 11, 13])
        ]

    tables = [
        [make_row() for _ in range(7)] for _ in range(dice.choice([0, 5, 6, 6, 7]))
    ]
    return dice.fields(board=["a", "a", "b", "c", ""], tables=[tables])


def _random_comment_file(dice):
    header = ["accession_number", "status", dice.choice(["comments"] * 5 + ["remark"])]
    dice.shuffle(header)
    if dice.random() < 0.3:
        header = [f'"""{name}"""' for name in header]
    quoted = ['"' + text.replace('"', '""') + '"' for text in COMMENTS]
    fields = [*quoted, "", " ", "A10001", 'say "hi', "back\\", '"a"b']
    records = [
        ";".join(dice.choices(fields, k=dice.choice([0, 2, 3, 3, 4])))
        for _ in range(12)
    ]
    newline = dice.choice(["\n", "\r\n"])
    bom = dice.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
    return bom + newline.join([";".join(header), *records]) + dice.choice(["", newline])


def _random_json_lines(dice, make_record):
    return "\n".join(dice.rows(40, lambda _: dice.document(make_record()))) + "\n"


def _random_landed_files(dice):
    def make_times():
        time = dice.moment()
        return [f"{time:%Y-%m-%d %H:%M:%S}"] * 12 + [
            f"{time:%Y-%m-%dT%H:%M:%S}",
            "2026-06-31",
        ]

    def make_order_ids():
        return [f"N{dice.key(60)}"]

    def make_inpatient_study():
        return dice.fields(
            naz_id=make_order_ids(),
            run_dt=make_times(),
            facility_id=["1", "2", "02", "x"],
            device_type=MODALITIES[:3],
            ae_title=DEVICES[2:5],
            **dict.fromkeys(
                ["naz_code", "naz_name", "accession_number", "studyuid"], NAMES
            ),
        )

    def make_inpatient_order():
        return dice.fields(
            naz_id=make_order_ids(),
            patient_id=NAMES,
            pay_type_name=["a"],
            sign_emp_id=["b"],
        )

    def make_load_event():
        entities = ["exams", "exams", "conclusions", "hold", "Exams", ""]
        return dice.fields(
            entity=entities, event_type=["started", "completed"], loaded=make_times()
        )

    def make_page(make_item):
        return [make_item(dice) for _ in range(dice.choice([0, 20, 30]))]

    def make_sheet():
        templates = [
            "A{}",
            " {} ",
            "\N{CYRILLIC SMALL LETTER A}{}",
            "b{}",
            "AB{}",
            "12",
            "a & b",
        ]
        return [dice.choice(templates).format(10000 + dice.key(400)) for _ in range(15)]

    contents = list(_random_crm_dictionaries(dice))
    for _ in range(12):
        contents += [
            (
                "appeals",
                dice.document({"result": {"items": make_page(_random_crm_item)}}),
            ),
            (
                "dismissals",
                dice.document(
                    {"result": {"items": [*make_page(_random_crm_item), {}]}}
                ),
            ),
            ("tickets", dice.document(make_page(_random_ticket))),
            ("grids", dice.document(_random_grid(dice))),
            ("comments", _random_comment_file(dice)),
            ("inpatient_studies", _random_json_lines(dice, make_inpatient_study)),
            ("inpatient_orders", _random_json_lines(dice, make_inpatient_order)),
            ("load_log", _random_json_lines(dice, make_load_event)),
            (
                "uploads",
                workbook(make_sheet(), [], make_sheet())[
                    : dice.choice([None] * 5 + [200])
                ],
            ),
        ]
    contents += [(feed, None) for feed in sorted({feed for feed, _ in contents})]
    names = ["a.xlsx", "b.XLSM", "c.xls", "d.xlsx", "e.xlsx.bak"]
    return [
        landed(
            n,
            feed,
            content,
            dice.choice([dice.moment(), "2026-06-01"]),
            dice.choice(names),
        )
        for n, (feed, content) in enumerate(contents)
    ]


def _random_doctor_verdicts(dice, conclusions):
    entries = [
        {
            "entry_id": entry_id,
            "accession_number": conclusion["accession_number"],
            "signed_at": dice.pick([conclusion["assignment_result_doc_created_date"]]),
            "verdict": dice.pick(
                ["normal", "abnormal", " Normal", "ABNORMAL ", "unclear", ""]
            ),
        }
        for entry_id, conclusion in enumerate(dice.choices(conclusions, k=2000))
    ]
    return entries + entries[::10]


def generate_edge_case_tables(seed):
    dice = RandomDataGenerator(seed)
    tables = {
        "exams": dice.rows(900, _random_exam),
        "conclusions": dice.rows(1200, _random_conclusion),
        "study_tasks": dice.rows(900, _random_task),
        "ai_reports": dice.rows(900, _random_ai_report),
        "viewer_log": dice.rows(6000, _random_viewer_event),
        "status_changes": dice.rows(2000, _random_status_change),
        "benefits": dice.rows(900, _random_benefit),
        "staff": dice.rows(300, _random_staff_row),
        "chat_messages": _random_chat_messages(dice),
        "landed_files": _random_landed_files(dice),
        "facilities": _random_facilities(dice),
        "tariffs": _random_tariffs(dice),
    }
    return {
        **tables,
        "doctor_verdicts": _random_doctor_verdicts(dice, tables["conclusions"]),
    }
