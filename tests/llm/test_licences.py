from __future__ import annotations

from cardwatch.llm.licences import file_licences


def test_own_notice_then_nearest_licence_file(spark):
    files = [
        ("LICENSE", "All rights reserved."), ("a/LICENSE", "Some words.\nReleased under the MIT License.\nMore."),
        ("a/b/one.txt", "plain text"), ("a/b/two.txt", "x\nLicensed under the Apache License, Version 2.0."),
        ("a/b/c/COPYING", "no terms here"), ("a/b/c/three.txt", None), ("ab/four.txt", ""),
        ("ab/four.txt", ""), (None, "Released under the MIT License."), ("a/five.txt", "The license of poets is old."),
        ("a/six.txt", "released UNDER the mit license"),
    ]
    found = {r.path: (r.licence, r.origin) for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "LICENSE": ("Proprietary", "LICENSE"), "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/one.txt": ("MIT", "a"),
        "a/b/two.txt": ("Apache-2.0", "a/b/two.txt"), "a/b/c/COPYING": (None, "a/b/c"), "a/b/c/three.txt": (None, "a/b/c"),
        "ab/four.txt": ("Proprietary", ""), "a/five.txt": ("MIT", "a"), "a/six.txt": ("MIT", "a/six.txt"),
    }


BSD = """Copyright (c) The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.
"""
MIT = """The MIT License (MIT)

Copyright (c) 2022 Seth Michael Larson

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.
"""
GPL_HEADER = """# Copyright (C) 2019 A. Author
#
# This file is part of Example.
#
# Example is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
import os
"""


def test_real_licence_texts_headers_and_identifiers(spark):
    comment = "/*\n" + "".join(f" * {line}\n" for line in MIT.splitlines()) + " */\nint main() { return 0; }\n"
    files = {
        "bsd/LICENSE": BSD, "bsd/a.txt": "plain text", "mit/COPYING": MIT, "mit/a.txt": None, "c/main.c": comment,
        "c/permission.txt": MIT.split("\n\n")[2] + "\n\n" + "Some other words follow here. " * 50,
        "c/gpl.py": GPL_HEADER, "c/one.c": "// SPDX-License-Identifier: MIT\nint x;",
        "c/two.c": "/* SPDX-License-Identifier: GPL-2.0-or-later */", "c/three.c": "# SPDX-License-Identifier: Apache-2.0 OR MIT\n",
        "g/LICENSE": "GNU GENERAL PUBLIC LICENSE", "b/LICENSE": "BSD 3-Clause License", "m/LICENSE": "Mozilla Public License Version 2.0",
        "c/prose.txt": "Copyright law is old.\n\nThe permission of the king was needed to print a book.",
    }
    found = {r.path: r.licence for r in file_licences(spark.createDataFrame(list(files.items()), "path string, text string")).collect()}
    assert found == {
        "bsd/LICENSE": "BSD-3-Clause", "bsd/a.txt": "BSD-3-Clause", "mit/COPYING": "MIT", "mit/a.txt": "MIT", "c/main.c": "MIT",
        "c/permission.txt": "MIT", "c/gpl.py": "GPL-2.0", "c/one.c": "MIT", "c/two.c": "GPL-2.0", "c/three.c": "Apache-2.0 OR MIT",
        "g/LICENSE": "GPL-3.0", "b/LICENSE": "BSD-3-Clause", "m/LICENSE": "MPL-2.0", "c/prose.txt": None,
    }


def test_empty_table(spark):
    assert file_licences(spark.createDataFrame([], "path string, text string")).count() == 0
