import pytest
from pyspark.sql import functions as F

from roleboard.functions import titles

# Worked examples of the title rules, made up for the test: (raw title, clean title, roles).
CASES = [
    ("AB03 - Admin Assistant", "Admin Assistant", ["Admin Assistant"]),
    ("11/ HR NO INTERVIEW", "Hr", ["Hr"]),
    ("\U0001F525 Sales Executive (Up to $4k) #HYTT", "Sales Executive", ["Sales Executive"]),
    ("[Urgent] Data Analyst | 5.5 days", "Data Analyst", ["Data Analyst"]),
    ("Senior Engineer", "Senior Engineer", []),
    ("Senior/Junior Engineer", "Senior/Junior Engineer", ["Junior Engineer"]),
    ("UI/UX Designer", "Ui/Ux Designer", ["Ui", "Ux Designer"]),
    ("Admin - Urgent", "Admin -", ["Admin -"]),
    ("(New) AB03 - Clerk", "Ab03 - Clerk", []),
    ("C# Developer", "C# Developer", []),
    ("C++ developer", "C++ Developer", ["C++ Developer"]),
    ("r&d co-ordinator", "R&D Co-Ordinator", ["R&D Co-Ordinator"]),
    ("Driver, Packer", "Driver, Packer", []),
    ("Admin/Admin", "Admin/Admin", ["Admin", "Admin"]),
    ("!! **Urgent Hiring** Barista --", "Barista", ["Barista"]),
    ("Fresh Graduate Trainee", "Fresh Graduate Trainee", ["Fresh Graduate Trainee"]),
    ("Café Crew", "Caf Crew", ["Caf Crew"]),
    ("Sr Accountant", "Sr Accountant", ["Sr Accountant"]),
    ("Cook (a (b) c)", "Cook C)", []),
    ("Nurse / 3D Artist /", "Nurse / 3D Artist /", ["Nurse"]),
    ("Seniority Planner", "Seniority Planner", []),
    ("Entry Level Auditor Fast Hire", "Auditor", ["Auditor"]),
    (None, "", []),
    ("Clerk travel opportunities", "Clerk", ["Clerk"]),
    ("Travelling Opportunities Driver", "Driver", ["Driver"]),
    ("Immediate Hiring Cook", "Cook", ["Cook"]),
    ("Waiter hiring now", "Waiter", ["Waiter"]),
    ("Fresh Grad Welcome Analyst", "Welcome Analyst", ["Welcome Analyst"]),
    ("Cashier (Mon-\nFri)", "Cashier (Mon- Fri)", []),
    ("  Packer\t-\n", "Packer", ["Packer"]),
    ("Urgently needed", "Urgently Needed", ["Urgently Needed"]),
    ("Baker 1 Day", "Baker", ["Baker"]),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, title string")
    out = df.select(
        "i",
        titles.clean_title(F.col("title")).alias("c"),
    ).withColumn("r", titles.split_roles(F.col("c")))
    return {r.i: (r.c, r.r) for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_worked_examples(cleaned, i):
    _, want_clean, want_roles = CASES[i]
    got_clean, got_roles = cleaned[i]
    assert got_clean == want_clean
    assert list(got_roles) == want_roles


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_laws_of_clean_titles(spark, data_root, folder):
    """Clean titles are trimmed ASCII text without hashtags or double spaces; roles are pieces of them."""
    import os

    from roleboard.sources import tables

    d = os.path.join(data_root, folder)
    clean = titles.clean_title(F.col("title"))
    out = tables.posting_batches(spark, d).select("title", clean.alias("c"), titles.split_roles(clean).alias("r")).distinct()
    for row in out.collect():
        assert row.c.isascii() and row.c == row.c.strip() and "  " not in row.c, row
        assert all(role and role in row.c for role in row.r), row
