"""Wording of common licence notices, by label, and the phrases that name a licence by themselves."""

#: A document that holds one of these phrases word by word carries the label.
PHRASES = [
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
]

#: Notices as their publishers word them; a document may change a few words.
NOTICES = [
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                 "compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("agpl-3", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation"),
    ("lgpl-2", "This work is licensed under the GNU Lesser General Public License, version 2"),
    ("lgpl-3", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("lgpl", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

_VERSIONS = {f"{v}{n}": n for n in "123" for v in ("", "v")}
#: Words that tell the licences of one family apart, by a word that all notices of the family hold.  Spellings of one
#: condition share a name.
DECIDING = {
    "creative": {"noncommercial": "nc", "commercial": "nc", "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd",
                 "derivs": "nd", "derivative": "nd", "sharealike": "sa", "alike": "sa"},
    "gnu": {"lesser": "lesser", "affero": "affero", **_VERSIONS},
    "apache": _VERSIONS,
    "mozilla": _VERSIONS,
}
