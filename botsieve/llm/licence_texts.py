"""Texts of common short licences, the one-line notices that name a licence, and digests of long licences."""

WARRANTY_BSD = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

CLAUSES_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

NAMES_BSD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

WARRANTY_ISC = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

ZERO_BSD = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."

ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.
"""

KNOWN = [
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("ISC", ISC + WARRANTY_ISC),
    ("ISC", "ISC License\n" + ISC + WARRANTY_ISC),
    ("0BSD", ZERO_BSD + WARRANTY_ISC),
    ("0BSD", "BSD Zero Clause License\n" + ZERO_BSD + WARRANTY_ISC),
    ("BSD-2-Clause", CLAUSES_BSD + WARRANTY_BSD),
    ("BSD-2-Clause", "BSD 2-Clause License\n" + CLAUSES_BSD + WARRANTY_BSD),
    ("BSD-3-Clause", CLAUSES_BSD + NAMES_BSD + WARRANTY_BSD),
    ("BSD-3-Clause", "BSD 3-Clause License\n" + CLAUSES_BSD + NAMES_BSD + WARRANTY_BSD),
    ("Zlib", ZLIB),
    ("Zlib", "zlib License\n" + ZLIB),
    *((name, f"{opening} the {title}{version}.") for name, title, versions in (
        ("MIT", "MIT License", [""]),
        ("ISC", "ISC License", [""]),
        ("Zlib", "zlib License", [""]),
        ("BSD-2-Clause", "BSD 2-Clause License", [""]),
        ("BSD-3-Clause", "BSD 3-Clause License", [""]),
        ("Apache-2.0", "Apache License", [", Version 2.0", " 2.0"]),
        ("MPL-2.0", "Mozilla Public License", [", version 2.0", " 2.0"]),
        ("GPL-2.0", "GNU General Public License", [", version 2", " v2"]),
        ("GPL-3.0", "GNU General Public License", [", version 3", " v3"]),
        ("LGPL-3.0", "GNU Lesser General Public License", [", version 3", " v3"]),
        ("AGPL-3.0", "GNU Affero General Public License", [", version 3", " v3"]),
    ) for version in versions for opening in ("Licensed under", "Released under", "This work is licensed under", "Distributed under")),
    *((f"CC-{kind}-4.0".replace("CC-0-4.0", "CC0-1.0"), f"{opening} {notice}.") for kind, notice in (
        ("BY", "CC BY 4.0"), ("BY-SA", "CC BY-SA 4.0"), ("BY-NC", "CC BY-NC 4.0"), ("BY-ND", "CC BY-ND 4.0"),
        ("BY-NC-SA", "CC BY-NC-SA 4.0"), ("BY-NC-ND", "CC BY-NC-ND 4.0"), ("0", "CC0 1.0"),
    ) for opening in ("Licensed under", "Released under", "This work is licensed under", "Distributed under")),
]

# Digests of the canonical forms of long licences: their editions, with and without the appendix on how to apply them.
FULL_TEXTS = {
    "Apache-2.0": [
        "609dc0c5450185ce70fb794d04d77a8f65ac0184618f8b59db1ec7393aa92a89",
        "660f06a4332bc13d1e80b4e6060388d67591a79ca834ae8dd091795b24281c34",
        "99b9aa93e07111d48e051300ae51af8bc0f7adb425d01d8bff7b0ac7e91e1e39",
        "9ebd0aae0286e92dec798e5f5527d74a9828cb9b9667e8120590c892868b6bc7",
        "a969d86e0f2028e9deee542815896312967b7f29f925cf520d00167421eb53db",
        "a9d421a2eb629a39d124657ada456b95fbe1298cbbaad184114d15ab0b7506d9",
        "bb27c94f027d7c6a3da9f5e6a553f7065dcd409d1910303d18ce2c710bca5ec3",
        "bd26f35a940207c1eb5c6df4086a26a1b9b5e0360ba84b36667819819c773f67",
        "c5ceeb36df7d7227e337132c6ee56a437f7c0b72dfd575ad04104550e1681793",
        "c715f40cf831e1715d75f30685a98998b922d32401463e099bd4b64cec85dadb",
        "c8afa57c0282d548f1dc6721e2ef3a10a6e8b07a47322705008705d9011ccbd9",
    ],
    "Artistic-1.0-Perl": [
        "65d0ff4370789225dbbdb844b3e799eb4deae1e6390d926e1fa79285812340ca",
    ],
    "BSD-3-Clause": [
        "08e51abca03ba6f98f8256fcc260708b6fa46f10f5449bdf30c810313588d04a",
    ],
    "CC0-1.0": [
        "d41fb95fe811233274ba3a5caf72f2a21020644430bb3d5df0db1b7b2a9c8d01",
    ],
    "GFDL-1.2": [
        "3e41011d9033355e889a79890b6956f7b100ca3f43fc3757581e86715d888ad3",
        "6b59e0e5e26f877d030f7d1b217e77c4a5108516b1819a740905a6e0b245a51c",
        "a59b99a402c66b788f9ff0a14fb9d767657c4c76c6c3caed18092fad272d86fb",
        "ecbed7d37487f117a345c172f9dfec43ba22cc20e2600abccb22de5ce361cc79",
    ],
    "GFDL-1.3": [
        "fc35545dd29caec29598df2ade331aa79fb6d28a650382ca3521028cb7663075",
    ],
    "GPL-1.0": [
        "1516fc03c102655c45dc96aa8d9ee8f195ef6f6ece130d6c7a3a5334638d8281",
        "1ceeee564f13fb3fd4b4a991710bd9467f016913714e6b32d40a0d0f08c34bed",
        "60fde8297693bd8d5cfc6a7ce743fbb6d072eaa95f543b4fdf2c342d9beb12ac",
        "7cc6a027669227b38c8c1db92dc74d346317a44df8dc994d21e1e43b314bcfe3",
        "8ef94de0f924eac1afa0a93ad7937ea7bfaf456865a2892d170a41ea62344b5e",
        "97c86f542e0bfb531d130ab008e129efe140a18d1933eaa28bdf799637ffebac",
        "a9fcdede724e1b0a980749b76cbe54a0ae5e2de488749af67e0e67ea052c1dba",
        "b85e6d5cfa46f06a8d0337ba637b35df2cdf28950c0af7f507ffdbcafff70085",
        "cbeec609b167e5fe17b75244e81e291c20fcb8637b85f55d8b0afd4ab801ef99",
        "d697b20efb9be99e7387689a7303970447ece0888e3f47cf1f75f993f9b01778",
        "f5ad72e57bf3574253a1d64c4f93747d700d16851c5ccb9707246a0fdd2f6cfd",
        "fd3c0f2cfa6ed6cc6cc90beaf3de172bb1a3e80dc1a3c29471c7c60d7bbda4ac",
        "fe015c9642d9e35c0e6f96345ef206281b71cee82314660c8f8dbf1e8c1572ff",
    ],
    "GPL-2.0": [
        "020aa3f36680d119b4e6a244ebd53dc0062b175e6db42a9d5b070f637d3c63f6",
        "02207e7e30c36913a496536564050008d986f500c181622c987b84e89a6cdc40",
        "098e480cd22d61608e9a1fe6fcd551dee2306798890d2d32e958d08f332cc44b",
        "0db113c57e424bd8a7e19b4962f1b0850d294b4cc80f81465a774718e1a5ce8e",
        "14c09ac6aadd3fe993ded934fba4e5efc9604541734e3193d7be8c0ce106bf93",
        "281eebece6be3443fbfe411cfc42d88d6d63749df7e781be9b742942f682376c",
        "2be924f4f0aacb44ce46a3e799cc3568d654d9ca6a0eb1ead94228aa7cf16b37",
        "3c5b7b14ca437ff4e6ba80fb337565fd2ada96d40050068fbb6c11abe0576cd4",
        "461a543192378f7e01dff5e219df50d9b0b2a578824a3cf7f181f06d525e3f7c",
        "514d0129ad6066ba5b96ea260d281ce49189067fed43d02e8db20401b21b22fd",
        "668427424bf5c3214e09ca4a90105122fcf5c876f9a4866b265ea3b5f9bd7d9f",
        "7b88bdf9f9f24a9239025d28cbde138b55ba1569a1111c57a5c1cfea762fbef8",
        "86ee975d5b8919a2df219e110075a1899c704162a877b060d59b78ff8978058b",
        "9acdcb94ff5f35fe2e955766f00c6c1ad1c381d97e85599ce16bb8039d5fec45",
        "ac612c6a2f7b70ddc0672448a49be35b86ad5aac7f5c913d487cccc37d238c53",
        "b202795c46364d7ab201e61fdeef5b2435768e46313cd17cf2aa6346be671036",
        "b5de3846805a6e3392a5707aa9dc0e4de2f007f8adf7700f3ddbc88496961241",
        "bd6eb33a95a147ecd0e835f2e840679e6a1c2556126db574330c7119d531dbf4",
        "c370be47b2768ea742dfd4b04e7428bc0ba05105b9deb7a264a00884ebfa9c6e",
        "cdb98e372a83abfeb25be57a8d338a115e64a0bae81304a106bc7aa262f447b1",
        "cf8435d33a39bc0c654e044d3eceb2c8e9af69d5e3377faf178e03da288b0ea5",
        "d32cfa4e4409ec7d769b9f03c9afe47c6d3f11168ffdbce9bf48af50225cd4e0",
        "d5b3d52dca1beffe5b6f9a1e4c95d321c715c2facfdaefc90717b65ba6634f22",
        "da796fb1b17c3480f178ec40694f849ce5059d4ee30ea04bccf3be6b56a6520a",
        "defb457768ec8b20dad7f630419a4d2b95fe81defc6dd81d9040c9334136b218",
        "e1ad77f64eb3f919b2ed6a7ae9eaea91a50ac96e12396e249ddd958928a36c3c",
        "e21408f02d3e02e64baee1b6433c8db7c175fc11d659695d3f52d7284ad12cff",
    ],
    "GPL-3.0": [
        "08acd1b371c2ded61361243dadd98b521d566faa72a0fa0947e944acdc3e0e92",
        "0a5f60a2324252182f4613c85575c644bbab25c142b2a84ebef94e90268e8a75",
        "4d02575f0a0981407a78218c240d127f7459a6ffe206dbe25fe2d1ad42c19cfc",
        "82e7080af213cfe6dafdba0d9a9488b06e41e0ef315ea67dcd2eef3edd94a5eb",
    ],
    "LGPL-2.0": [
        "3314176d2dd75d9bfcf6d00a276fafdb584d6d9fcddbd3408d98c309124b96eb",
        "35f73d6b65087fbab75643406299317e5d688412bcdc8c85d57139dd79d8046b",
        "4497567fb77370660d1530d1178f19a56cf15c85a952f0f8dceaaf3f318b3b86",
        "64589a0369d4156a9ae2ee99b798912e9efb9d90f3ee8ca67997997a8b1510ba",
        "68cf477cbf693df9226399548ec4d35c72d20a49cecd4457d2f8510bf1841d2e",
        "6e5f872202b3f511197d708ab26773efe813d04b41f6e7e2a6c8a691599a5a8c",
        "781f48eba909a4f23bbc4a5397c4e1704b843fcc2d44d4e78c4714cfb317605e",
        "8257beef591e3a6f5759b3854e9a1a84e27b03c01cd86782df18fd29c6c194c3",
        "8a14bcd2b24833c9f397e9a6d772100c8d75662244c6098bfcd4ecda3d20b4b5",
        "9dec3b3a13f50c40cff2f48c131a1a74a2a57bfdbe98ca4a4c5dbd982f431ddb",
        "b52aa856a77075d5605a2494745e7889a1eabf190af6a4f41873a2c1f9b84c66",
        "d17bd42dd6de9c4e816dc7450cb0f5b5bfc44579bf6115965366e6f73b275396",
        "e03b2e2e8d01195fff3a86782c626194a35b654719157223946b34b28dcf485e",
        "f32079ea2212b19aa8d31b1d7a83e3626dc33c49d532e0c030f3e2b2763b449a",
        "f428c02b41742d327199d0a8d8aab7d8bdf998616a5ae7efecb5e14e344ab98e",
        "fdaa5d87ca371c196b3a7f3bc038363eeba5fc0a7ad31b962cb704fd6e0dd9f8",
    ],
    "LGPL-2.1": [
        "0a5bcf0a275c024029dc8c51720bd2a47b583fd2b1a66b8bea4a4b9e4576ea75",
        "56e4bab9852ba79c103be91a16e698137cdf650ad67d12a98b8ec3b6f9773d6c",
        "8293bd41f0433173297f3a69c5f22da5c9d8b99067ed296307f76082613a4d82",
        "8bfde5823f46372841114cf7e437e7df1c8f246bbfcc085eb252fa461a8930ee",
        "a4630642a66057ce624ab8d0a96dd7133f7daf456624c2dee21d3f829b73f52f",
        "a81a7138d8156c8e0b20efeea76aa521fb103cacd151016181566a50cda4567b",
        "ac5b0cba8ca3d5e9e82b061b9040efe1cb4ae764084748bba5095c62f2a8c435",
        "b22b44ae7904ec2452c0bfa0f7b8beb625644d97af846c2e8222b4ec5736e5e6",
        "b2361d677def6e1f558a083baa7e661398bb27c7a73d6f9134a0e2b862710ccd",
        "c15b2be005f6ebd0a675b903aaf32a2de637241f86e9e2a6be871d76aac3284d",
        "ccae359586157f9924c32f781b78d9640b04b992ff2541ba9f7d9906cb401ba9",
        "ce0340f5394bb7a788c92f51a34692116819e65f57c428b53e4367aa70f4c8dd",
        "e565096c442fcbdc88eca841e02841972133d4af82559598c36c3b8c5fed5dd0",
        "eeea22b3eb648c0fecd53a4acfb3f5256bce01ba9dcdab23a057d4f7343eeedd",
        "f734ba4f41711d085fa34e283900a87a0c873d1e46529d47598f88e5ec39ade3",
    ],
    "LGPL-3.0": [
        "ecfe0429facaf45d8efb507d2e830b576f1864dd3dc9b7a8cde9d4e83ef383a4",
    ],
    "MPL-1.1": [
        "11c2eb72d40abf2a683bc9cff760fdda18464ff40df5e2ecffe5eeef4003be6b",
        "b8b4973307c376c03efe12bedfc3b5370540a59343869cbd2cf2fd70cff4ba63",
    ],
    "MPL-2.0": [
        "8af03dd003f089b551aee0b20679b2661d327794b4e831129e323e1a565a2d6b",
    ],
}
