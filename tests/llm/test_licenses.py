"""Published licence notices as files carry them: wrapped, in comments, with copyright lines of made-up holders."""

import textwrap

from linkrank.llm.licenses import license_notices

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
FREE = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
LATER = "either version {} of the License, or (at your option) any later version."
HOPE = "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
]
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
NOTICES = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
        "", "    http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": ["MIT License", "", "Copyright (c) 2020 Somebody", "", MIT_GRANT, "", MIT_NOTICE],
    "GPL-2.0-or-later": [f"This program is free software; {FREE.format('General')}; {LATER.format(2)}", "", HOPE],
    "GPL-3.0-or-later": [f"This program is free software: {FREE.format('General')}, {LATER.format(3)}", "", HOPE],
    "LGPL-2.1-or-later": [f"This library is free software; {FREE.format('Lesser General')}; {LATER.format('2.1')}"],
    "LGPL-3.0-or-later": [f"This library is free software: {FREE.format('Lesser General')}, {LATER.format(3)}"],
    "AGPL-3.0-or-later": [f"This program is free software: {FREE.format('Affero General')}, {LATER.format(3)}"],
    "BSD-2-Clause": BSD[:3],
    "BSD-3-Clause": BSD,
    "ISC": [f"{ISC}, provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": [f"{ISC}."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."],
}


def _wrapped(parts, width, mark):
    lines = [line for part in parts for line in textwrap.wrap(part, width) or [""]]
    return "\n".join(f"{mark}{line}" for line in ["Copyright 2021 Somebody Else", *lines]) + "\n\nint x = 1;"


def test_wrapped_notices_in_comments(spark):
    rows, want = [], []
    for licence, parts in NOTICES.items():
        for width, mark in ((72, ""), (60, " * "), (78, "# "), (100, "// ")):
            want.append((len(rows), licence, 1))
            rows.append((len(rows), _wrapped(parts, width, mark)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, license_notices(docs).collect())) == want
    windows = docs.selectExpr("doc_id", r"replace(text, '\n', '\r\n') AS text")
    assert sorted(map(tuple, license_notices(windows).collect())) == want


def test_odd_documents_have_no_notice(odd_docs, no_docs):
    assert license_notices(odd_docs).collect() == [] and license_notices(no_docs).collect() == []
