from pricewright.llm.common import words_of
from pricewright.llm.licenses import Automaton, find_licenses, scan

SCHEMA = "doc_id long, text string, labels int"

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD = ["""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.""", """2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.""",
       """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the University of California, Berkeley and its
contributors.""", """4. Neither the name of the University nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.""",
       """THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN
IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""]


def test_optional_and_replaceable_wording():
    automaton = Automaton.compile("x", "[[Copyright <<2>>]] use of this [[fine]] software is <<1>> granted")
    accepts = lambda text: automaton.found_in(words_of(text), b" " + b" ".join(words_of(text)) + b" ")
    assert accepts(b"so: Use of THIS software, is granted.")
    assert accepts(b"copyright A. use of this fine software is hereby granted")
    assert not accepts(b"use of this fine fine software is hereby granted")
    assert not accepts(b"use of this software is not at all granted")
    assert not accepts(b"use of software is granted")


def test_named_and_quoted_licenses(spark):
    texts = [None, "", "MIT license; mit-License\nCC BY", "Released under the MIT License.", "smit license",
             "Licensed under the Apache License, Version 2.0.", "cc\u00a0by", "cc by cc by", "é " * 50_000 + "apache license"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in find_licenses(docs).collect()}
    assert got == {
        0: (0, 0, None, None, "", "", 0.0), 1: (0, 0, None, None, "", "", 0.0),
        2: (6, 3, 0, 4, "cc-by,mit", "cc-by,mit", 0.5), 3: (5, 1, 3, 3, "mit", "mit,mit-notice", 1.0),
        4: (2, 0, None, None, "", "", 0.0), 5: (8, 1, 3, 3, "apache", "apache,apache-notice", 1.0),
        6: (1, 0, None, None, "", "", 0.0), 7: (4, 2, 0, 2, "cc-by", "cc-by", 0.5),
        8: (50_002, 1, 50_000, 50_000, "apache", "apache", 0.5)}
    assert find_licenses(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_of_several_wordings():
    automaton = Automaton.compile("x", "use {{is||was {{never||not}}||were}} granted")
    accepts = lambda text: automaton.found_in(words_of(text), b" " + b" ".join(words_of(text)) + b" ")
    assert all(map(accepts, (b"use is granted", b"use was never granted", b"use was not granted", b"use were granted")))
    assert not any(map(accepts, (b"use granted", b"use was granted", b"use is were granted", b"use not granted")))


def test_whole_texts_are_told_apart_and_altered_ones_refused():
    def found(*parts):
        result = scan("\n\n".join(("Copyright A. Person", *parts, "More text.")).encode())
        return result[5], result[6]

    assert found(MIT) == ("mit-text", 1.0) and found(ISC) == ("isc-text", 1.0)
    assert found(MIT.replace('"AS IS"', "“AS IS”")) == ("mit-text", 1.0)
    source, binary, advertising, names, disclaimer = BSD
    assert found(source, disclaimer) == ("bsd-1-clause-text", 1.0)
    assert found(source, binary, disclaimer) == ("bsd-2-clause-text", 1.0)
    assert found(source, binary, names, disclaimer) == ("bsd-3-clause-text", 1.0)
    assert found(*BSD) == ("bsd-4-clause-text", 1.0)
    # The alterations are made up for the test, but for the first: one licence adds this sentence to the MIT text.
    assert found(MIT.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil.\n\nTHE SOFTWARE IS")) == ("", 0.0)
    for text in (MIT, ISC, "\n".join(BSD)):
        words = text.split()
        for at in (len(words) // 2, len(words) - 2):
            assert found(" ".join(words[:at] + ["unless", "we", "object"] + words[at:])) == ("", 0.0)
        assert found(" ".join(words[:-1])) == ("", 0.0)
