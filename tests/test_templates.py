import os
import re

import pytest

from outagelink import jobs
from outagelink.operators.templates import message_templates


def plain_templates(messages):
    """Every message compared with every other one of its length."""
    words = {m: ["#\n" if re.search("[0-9]", w) else w for w in re.split("[ \t\n\r\x0b\f]+", m) if w] for m in messages}
    root = {m: m for m in messages}

    def find(m):
        while root[m] != m:
            m = root[m]
        return m

    for a in messages:
        for b in messages:
            if a < b and len(words[a]) == len(words[b]) and 5 * sum(x != y for x, y in zip(words[a], words[b])) <= len(words[a]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    groups = {}
    for m in messages:
        groups.setdefault(find(m), []).append(m)
    template = lambda group: " ".join(w[0] if len(set(w)) == 1 and w[0] != "#\n" else "*" for w in zip(*(words[m] for m in group)))
    return sorted((example, template(g), len(g), sum(messages[m] for m in g)) for example, g in groups.items())


def test_planted_templates(spark):
    # made-up announcements; the last but two is linked to the first through the others
    told = {
        "Power off in Alamo until 5 PM on Monday due to wind": 3, "Power off in Alamo until 6:30 PM on Monday due to wind": 4,
        "Power off in Clayton until 9 AM on Monday due to wind": 1, "Power off in Clayton until 9 AM on Tuesday due to  rain": 1,
        "All clear": 7, "All done": 2, "": 1, " \t": 2, "Crew 12 is here": 5, "Crew is here 12": 1,
    }
    table = spark.createDataFrame(list(told.items()), "message string, premises long")
    rows = sorted(map(tuple, message_templates(table).collect()))
    assert rows == plain_templates(told)
    assert ("Power off in Alamo until 5 PM on Monday due to wind", "Power off in * until * * on * due to *", 4, 9) in rows and ("", "", 2, 3) in rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_templates_of_the_tables(spark, data_dir, name):
    folder, told = os.path.join(data_dir, name), {}
    for r in jobs.parse_status(spark, folder).where("kind = 'ok'").collect():
        told[r.message] = told.get(r.message, 0) + 1
    assert sorted(map(tuple, jobs.message_templates(spark, folder).collect())) == plain_templates(told)
