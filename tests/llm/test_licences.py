"""Licences of a small tree of files."""

from dockstats.llm.licences import scan_licences


def test_own_inherited_and_missing(spark):
    files = [
        ("a/LICENSE", "x\nReleased under the MIT License.\ny"),
        ("a/b/c/main", "no notice"),
        ("a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/own", "# Licensed under the Apache License, Version 2.0.\r\ncode"),
        ("a/other", None),
        ("a/other", None),
        ("b/alone", "a licence to fish and to hunt in the woods"),
        ("top", ""),
        (None, "Released under the MIT License."),
        ("z/LICENSE", "nothing of the kind"),
        ("z/file", "word " * 50_000),
    ]
    frame = spark.createDataFrame([(*f, "x") for f in files], "path string, text string, licence string")
    rows = {r.path: (r.licence, r.origin) for r in scan_licences(frame).collect()}
    assert rows == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/c/main": ("GPL-3.0", "a/b/COPYING.txt"),
        "a/b/COPYING.txt": ("GPL-3.0", "a/b/COPYING.txt"),
        "a/b/own": ("Apache-2.0", "a/b/own"),
        "a/other": ("MIT", "a/LICENSE"),
        "b/alone": (None, None),
        "top": (None, None),
        None: (None, None),
        "z/LICENSE": (None, None),
        "z/file": (None, None),
    }
    assert scan_licences(frame.limit(0)).count() == 0


def test_wrapped_notices(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
print()"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    mit = """Permission is hereby granted, free of
charge, to any person obtaining a copy
of this software and associated documentation files"""
    files = {
        "gpl3": (gpl.format("", 3), "GPL-3.0"),
        "gpl2": (gpl.format("", 2), "GPL-2.0"),
        "lgpl3": (gpl.format("Lesser ", 3), "LGPL-3.0"),
        "agpl3": (gpl.format("Affero ", 3), "AGPL-3.0"),
        "mpl": (mpl, "MPL-2.0"),
        "mit": (mit, "MIT"),
        "within": ("It sorts numbers and prints them in columns. Released under the MIT\nLicense. Bug reports and other letters are welcome at any time.", "MIT"),
        "down/COPYING": ("word " * 3000 + "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n" + "more " * 3000, "GPL-3.0"),
        "down/file": ("code", "GPL-3.0"),
        "prose": ("The person was free to go, and the public of the general store left under the rain.", None),
    }
    frame = spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")
    assert {r.path: r.licence for r in scan_licences(frame).collect()} == {p: n for p, (_, n) in files.items()}
