"""Signups, deletions, logins and favourite flags, with the rows that each rule gives.

Accounts and passwords here are made up for the tests.
"""

import hashlib

import pytest

from pennant.plans import accounts as A
from pennant.sources.tables import SCHEMAS


def _digest(password):
    return hashlib.sha256(password.encode()).hexdigest()


@pytest.fixture(scope="module")
def accounts(spark):
    rows = [
        ("old", _digest("secret0"), ["T1", "T2"], [("T1", "7")]),
        ("other", _digest("secret9"), None, None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["account_docs"])


@pytest.fixture(scope="module")
def signups(spark):
    rows = [
        (1, "new", "secret1", "secret1"),
        (1, "new", "secret1", "secret1"),  # delivered twice
        (2, "new", "secret2", "secret2"),
        (3, "b", "", ""),
        (4, "c", "short", "short"),
        (5, "d", "secret1", "secret2"),
        (6, "old", "secret1", "secret1"),
        (7, None, "secret1", "secret1"),
        (8, "e", "sixsix", "sixsix"),
        (9, "f", "short", "other"),  # two rules fail: the first one counts
    ]
    return spark.createDataFrame(rows, "seq long, user_id string, password string, confirmation string")


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        (1, "delete", "old", None), (2, "delete", "old", None), (3, "delete", "ghost", None),
        (4, "login", "old", "secret0"), (5, "login", "old", "secret9"), (6, "login", "ghost", "secret0"), (7, "login", "other", None),
    ]
    return spark.createDataFrame(rows, "seq long, action string, user_id string, password string")


def test_signup_rules(signups):
    got = {r.seq: r.rule for r in A.validate_signups(signups).collect()}
    assert got == {1: None, 2: None, 3: "empty", 4: "short", 5: "mismatch", 6: None, 7: "empty", 8: None, 9: "short"}


def test_first_valid_signup_creates_the_account(accounts, signups):
    got = {r.user_id: (r.digest, r.my_team, r.my_player) for r in A.register_accounts(accounts, signups).collect()}
    assert set(got) == {"old", "other", "new", "e"}
    assert got["new"] == (_digest("secret1"), [], [])
    assert got["old"][0] == _digest("secret0")  # an existing account keeps its password
    results = {r.seq: r.result for r in A.signup_outcomes(accounts, signups).collect()}
    assert results == {1: "created", 2: "duplicate", 3: "empty", 4: "short", 5: "mismatch", 6: "duplicate", 7: "empty", 8: "created", 9: "short"}


def test_deletions(accounts, requests):
    assert [r.user_id for r in A.delete_accounts(accounts, requests).collect()] == ["other"]
    assert {r.seq: r.deleted for r in A.deletion_outcomes(accounts, requests).collect()} == {1: True, 2: False, 3: False}


def test_logins(accounts, requests):
    assert {r.seq: r.success for r in A.login_audit(requests, accounts).collect()} == {4: True, 5: False, 6: False, 7: False}


def test_favorite_flags(spark, accounts):
    views = spark.createDataFrame([
        ("old", "T1", None), ("old", "T1", None), ("old", "T3", None), ("old", "T1", "7"), ("old", "T2", "7"), ("other", "T1", None), ("ghost", "T1", "7"),
        ("old", None, None),
    ], "user_id string, team string, number string")
    got = {tuple(r)[:3]: r.is_favorite for r in A.favorite_flags(views, accounts).collect()}
    assert got == {
        ("old", "T1", None): True, ("old", "T3", None): False, ("old", "T1", "7"): True, ("old", "T2", "7"): False,
        ("other", "T1", None): False, ("ghost", "T1", "7"): False, ("old", None, None): False,
    }
