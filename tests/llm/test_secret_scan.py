"""Credentials in texts. All credentials here are made up for the tests."""

from hashlib import sha1

from procurelens.llm import secret_scan as S


def made_up(i):
    return sha1(str(i).encode()).hexdigest()


def test_secrets_are_replaced_and_harmless_strings_stay(spark, make_words):
    secret = [(i, f'{make_words(i, 20)} token = "{made_up(i)}" {make_words(i + 1, 9)}', None) for i in range(40)]
    harmless = [(100 + i, f"see commit {made_up(i)} or mail someone.{i}.longname@mail.example.com {'longword' * 4}", "tests/a") for i in range(40)]
    docs = spark.createDataFrame([*secret, *harmless, (200, f'password: "{made_up(7)}x" and api_key={made_up(8)}', "b"),
                                  (201, f'{{"token":"{made_up(9)}","api_key":"{made_up(10)}","n":1}}', "b")],
                                 "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in S.redacted(docs, path_col="source").collect()}
    assert all(made_up(i) not in texts[i] and S.REPLACEMENT in texts[i] for i in range(40))
    assert all(texts[i] == t for i, t, _ in harmless)
    assert texts[200].count(S.REPLACEMENT) == 2
    assert texts[201] == f'{{"token":"{S.REPLACEMENT}","api_key":"{S.REPLACEMENT}","n":1}}'


def test_addresses_beside_a_secret_do_not_hide_it(spark, make_words):
    # Made-up credentials, in words that also hold an address.
    forms = ['{{"url":"https://api.example.com/v1/items","token":"{}"}}', "https://api.example.com/v1/items?page=2&api_key={}&sort=up",
             "postgres://app:{}@db.example.com/main", '{{"token":"{}","mail":"someone.longname@mail.example.com"}}']
    rows = [(i, f"{make_words(i, 9)} {forms[i % 4].format(made_up(i))} {make_words(i + 1, 9)}") for i in range(80)]
    harmless = [(100 + i, f"see https://code.example.com/commit/{made_up(i)} or someone.{i}.longname@mail.example.com") for i in range(40)]
    texts = {r.doc_id: r.text for r in S.redacted(spark.createDataFrame(rows + harmless, "doc_id long, text string")).collect()}
    assert all(texts[i] == t.replace(made_up(i), S.REPLACEMENT) for i, t in rows)
    assert all(texts[i] == t for i, t in harmless)


def test_passwords_of_any_length_and_symbols_are_found(spark, make_words):
    # Made-up passwords; the first rows are clear cases to learn from.
    forms = ['password = "{}"', "DB_PASSWORD={}", "pwd: {}", '{{"user":"kim","passwd":"{}","n":1}}', "postgres://app:{}@db.example.com/main",
             "Server=db;Password={};Timeout=5"]
    values = ["Tr0ub4dor&3", "x9!kQz7", "p4$$w0rd%Zq", "8fG^2m", "a1b2c3d4e5!f6g7h8"]
    rows = [(i, f"{make_words(i, 9)} {forms[i % 6].format(values[i % 5])} {make_words(i + 1, 9)}") for i in range(60)]
    rows += [(60, 'password = "two w0rds & m0re!" and two more')]
    harmless = [(100 + i, f"password: {w} and {'longword' * 3} or someone.{i}.longname@mail.example.com, x9!kQz7") for i, w in enumerate(["required", "string"] * 20)]
    texts = {r.doc_id: r.text for r in S.redacted(spark.createDataFrame(rows + harmless, "doc_id long, text string")).collect()}
    assert all(texts[i] == t.replace(values[i % 5], S.REPLACEMENT) for i, t in rows[:60])
    assert texts[60] == f'password = "{S.REPLACEMENT}" and two more'
    assert all(texts[i] == t for i, t in harmless)


def test_reviewed_findings_decide(spark):
    docs = spark.createDataFrame([(i, f"ticket {made_up(i)}") for i in range(60)] + [(i, f"{'plainword' * 3}{'x' * (i % 9)}") for i in range(60, 90)],
                                 "doc_id long, text string")
    found = S.candidates(docs, "doc_id")
    reviewed = found.withColumn("label", (found.doc_id < 60).cast("double")).where("doc_id % 2 = 0")
    assert all(r.is_secret == (r.doc_id < 60) for r in S.judged(found, reviewed).collect())


def test_odd_rows(odd_docs, no_docs):
    found = S.redacted(odd_docs, path_col="source")
    assert found.columns == odd_docs.columns
    key = lambda r: str(tuple(r))
    assert sorted(found.collect(), key=key) == sorted(odd_docs.collect(), key=key)
    assert S.redacted(no_docs).count() == 0


def test_long_repeated_names_take_linear_time(spark):
    # Made-up addresses and names of many parts.
    texts = ["?" + "a_" * 200_000, "?" + "a-" * 200_000 + "token=abcd1234efgh", "a_" * 100_000 + "password: x9Kd72hQ", "token_" * 50_000]
    found = S.candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "doc_id").where("assigned = 1").collect()
    assert {(r.doc_id, r.value) for r in found} >= {(1, "abcd1234efgh"), (2, "x9Kd72hQ")}
