"""Sequential Python reference implementations of jobs that cannot be expressed in SQL."""

import csv
import html
import io
import re
import zipfile
from collections import defaultdict

from tests.support.tables import read_records

CYRILLIC_A = "\N{CYRILLIC CAPITAL LETTER A}\N{CYRILLIC SMALL LETTER A}"
CATEGORIES = {"1": "123", "2": "123", "3": "1234", "4": "12"}


def labels(data_dir):
    """Return (message_id, chat_id, study, group, category, time) for each completed dialog."""
    messages = {
        row["message_id"]: row for row in read_records(data_dir, "chat_messages")
    }
    queues = defaultdict(list)
    groups = {}
    results = []
    for message_id, message in sorted(messages.items()):
        chat = message["chat_id"]
        text = (message["message_text"] or "").strip()
        if text.endswith("#bot") or re.search(r"\[/USER]|\[USER=[0-9]+]", text):
            continue
        if chat in groups and text in list(CATEGORIES[groups[chat]]):
            study = queues[chat].pop(0)
            group = groups.pop(chat)
            results.append(
                (message_id, chat, study, int(group), int(text), message["sent_at"])
            )
        elif queues[chat] and chat not in groups and text in CATEGORIES:
            groups[chat] = text
        for word in re.split(r"[\s,]", text):
            if (
                re.fullmatch(f"[Aa{CYRILLIC_A}]?[0-9]{{4,20}}", word)
                and word not in queues[chat]
            ):
                queues[chat].append(word)
    return results


def defect_register(data_dir):
    """Return (study, group, category, time, message_id) for each study's latest label."""
    sorted_labels = sorted(labels(data_dir), key=lambda label: (label[5], label[0]))
    return list({label[2]: (*label[2:], label[0]) for label in sorted_labels}.values())


def read_sorted_landed_files(data_dir, feed):
    files = [
        row for row in read_records(data_dir, "landed_files") if row["feed"] == feed
    ]
    return sorted(files, key=lambda row: (row["landed_at"], row["file_id"]))


def read_comment_records(data_dir):
    for file in read_sorted_landed_files(data_dir, "comments"):
        body = (file["body"] or "").lstrip("\N{ZERO WIDTH NO-BREAK SPACE}")
        lines = [
            line
            for line in csv.reader(io.StringIO(body, newline=""), delimiter=";")
            if line
        ]
        header = [name.strip('"') for name in lines[0]] if lines else []
        if "comments" not in header:
            continue
        for row_no, line in enumerate(lines[1:], start=1):
            record = defaultdict(str, zip(header, line))
            comment = " ".join(record["comments"].replace('"', "").split())
            yield file["file_id"], row_no, record["accession_number"], record[
                "status"
            ], comment


def parse_study_number(text):
    match = re.fullmatch(
        f"([A-Za-z])?(?(1)|[{CYRILLIC_A}]?)([0-9]{{5,}})", "".join(text.split())
    )
    return match and (match[1] or "A").upper() + match[2]


def _parse_workbook_cells(content):
    """Parse a workbook with regexes to stay independent of the production reader."""
    archive = zipfile.ZipFile(io.BytesIO(content or b""))

    def find_all(pattern, part):
        return re.findall(pattern, archive.read(f"xl/{part}").decode(), re.DOTALL)

    def extract_text(xml):
        return html.unescape(re.sub("<[^>]*>", "", xml))

    strings = find_all("<si>(.*?)</si>", "sharedStrings.xml")
    parts = dict(find_all('Id="(.*?)".*?Target="(.*?)"', "_rels/workbook.xml.rels"))
    for sheet_no, rel_id in enumerate(
        find_all('r:id="(.*?)"', "workbook.xml"), start=1
    ):
        for row_no, attrs, xml in find_all(
            r'<c r="A(\d+)"([^>/]*)>(.*?)</c>', parts[rel_id]
        ):
            value = extract_text(
                strings[int(extract_text(xml))] if attrs == ' t="s"' else xml
            )
            yield sheet_no, int(row_no), value, parse_study_number(value)


def read_landed_workbooks(data_dir):
    """Yield (file, cells) in landing order. `cells` is None if the workbook is unreadable."""
    for file in read_sorted_landed_files(data_dir, "uploads"):
        if file["file_path"].lower().endswith((".xlsx", ".xlsm", ".xls")):
            try:
                yield file, list(_parse_workbook_cells(file["raw_bytes"]))
            except zipfile.BadZipFile:
                yield file, None


def extract_study_numbers(cells):
    return {cell[3] for cell in cells or []} - {None}


def area_under_curve(labelled_scores):
    """Compute ROC AUC from (label, score) pairs by pairwise comparison, counting ties as half."""
    positives = [score for label, score in labelled_scores if label]
    negatives = [score for label, score in labelled_scores if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
