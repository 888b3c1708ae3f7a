"""Wording of common licences, with marks for what may be left out or differ (see `blotter.llm.licenses`)."""

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var;original="THE AUTHORS OR COPYRIGHT HOLDERS";words="1-20">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND <<var;original="THE AUTHOR";words="1-20">> DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
<<var;original="THE AUTHOR";words="1-20">> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

BSD_3_CLAUSE = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.

<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

<<beginOptional>>3.<<endOptional>> Neither the name of <<var;original="the copyright holder";words="1-20">> nor the names
of its contributors may be used to endorse or promote products derived from this software without specific prior written
permission.

THIS SOFTWARE IS PROVIDED BY <<var;original="THE COPYRIGHT HOLDERS AND CONTRIBUTORS";words="1-20">> "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED.
"""

APACHE_2_0 = """
Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use this file except in
compliance with the License.<<endOptional>>
"""

GPL_NOTICE = """
GNU General Public License <<beginOptional>>as published by the Free Software Foundation;<<endOptional>>
<<beginOptional>>either<<endOptional>> version {version} <<beginOptional>>of the License<<endOptional>>
<<beginOptional>>, or (at your option) any later version<<endOptional>>
"""

TEMPLATES = {
    "apache-2.0": APACHE_2_0,
    "bsd-3-clause": BSD_3_CLAUSE,
    "cc-by-4.0": "CC BY 4.0",
    "cc-by-nc-4.0": "CC BY-NC 4.0",
    "gpl-2.0": GPL_NOTICE.format(version=2),
    "gpl-3.0": GPL_NOTICE.format(version=3),
    "isc": ISC,
    "mit-text": MIT,
}
