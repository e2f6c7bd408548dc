"""Factories for synthetic source rows, used in tests with hand-computed expected results."""

import json
from datetime import date, timedelta

from tests.support.tables import CENTRE_FACILITY_ID, at, landed

day = date.fromisoformat


def make_conclusion(study, signed, **overrides):
    return {
        "accession_number": study,
        "study_uid": f"uid of {study}",
        "assignment_result_doc_created_date": at(signed),
        "assignment_describe_mu_id": CENTRE_FACILITY_ID,
        "assessment_result_type_code": 1,
        "device_type": "CT",
        **overrides,
    }


def make_reading(study, start, seconds, code="33", **overrides):
    """Build a conclusion row for job 1 and patient 1, signed `seconds` after `start`."""
    defaults = {
        "assignment_describe_start_date": at(start),
        "assignment_status": "done",
        "assignment_result_emp_fio": "Doctor",
        "assignment_result_emp_job_execution_id": 1,
        "patient_id": 1,
        "diagnostic_code": code,
    }
    return make_conclusion(
        study, str(at(start) + timedelta(seconds=seconds)), **defaults | overrides
    )


def make_exam(study, conducted="2026-06-30", **overrides):
    return {
        "accession_number": study,
        "study_uid": f"uid of {study}",
        "conduct_date": conducted and at(conducted),
        "device_type": "CT",
        "ae_title": "D",
        "conduct_mo_name": "Clinic",
        **overrides,
    }


def task(study, feed, created=None, ended=None, **overrides):
    timestamps = {
        "created_at": created and at(created),
        "ended_at": ended and at(ended),
    }
    return {"accession_number": study, "feed": feed, **timestamps, **overrides}


def make_ai_report(study, norma=1, model=7, delay=0, ready="2026-06-01", error=None):
    result = {"norma": norma, "modelId": model, "error": error}
    timestamps = {
        "pumStudyReadyForAiTime": at(ready),
        "pumReportSentTime": at(ready) + timedelta(0, delay),
    }
    return {
        "app_source": "CDS",
        "raw_data": json.dumps({"studyIUID": f"uid of {study}", "aiResult": result}),
        "computed_data": json.dumps(timestamps, default=str),
    }


def verdict(entry_id, study, signed, text, **overrides):
    entry = {"entry_id": entry_id, "accession_number": study, "signed_at": at(signed)}
    return {**entry, "verdict": text, **overrides}


def make_viewer_event(study, opened, tag="CT", **overrides):
    return {
        "study_iuid": f"uid of {study}",
        "opened_at": at(opened),
        "modality": tag,
        **overrides,
    }


def changes(event_id, *transitions):
    """Build status change rows for job 1 and patient 1 on 30 June from 'HH:MM STATUS' strings."""
    base_row = {
        "event_id": event_id,
        "patient_id": 1,
        "medical_employee_job_info_id": 1,
    }
    return [
        {**base_row, "change_time": at(f"2026-06-30 {time_of_day}"), "status": status}
        for time_of_day, status in map(str.split, transitions)
    ]


def make_facility(lpu_id, parent_id=None, name=None):
    return {"lpu_id": lpu_id, "main_lpu_id": parent_id, "lpu_short_name": name}


def make_json_lines_file(file_id, feed, *lines):
    serialized = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    return landed(file_id, feed, "\n".join(serialized))
