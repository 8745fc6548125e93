"""Hand-written sentences with phrasings held out from detector training. All values are synthetic."""

import re

# PII is annotated inline as <kind value>.
_SENTENCES = """
My number is <phone 2025550143>
You can get hold of me on <phone 07700 900123> after six.
If nobody answers, try <phone (415) 555-0199> instead.
The caretaker can be reached at <phone 6175550112> on weekends.
Questions? Phone the front desk: <phone 555-0134>.
Sam left a message and <phone 312.555.0187> to ring back.
Bitte rufen Sie mich an: <phone 030 5550123>.
Mon numéro est le <phone 06 39 98 12 34>.
Llámame al móvil <phone 612 345 678> por la tarde.
Cell: <phone 9175550166>
For tickets dial <phone 1-800-555-0101> today.
Our office, <phone 020 7946 0958>, opens at nine.
They paid with <card 5500 0000 1234 0005> at the kiosk.
Charge it to my debit card, <card 4716-9930-2281-4473>, please.
Kreditkarte <card 4929718300452217> wurde gesperrt.
The Amex ending the list is <card 3714 496353 98432>.
The form listed <national_id 078-05-1120> beside the name.
Social Security no. <national_id 219099999> was reused.
Employee SSN <national_id 987 65 4321> is on file.
Wire the deposit to <iban GB00 NWBK 6016 1331 9268 19> by Monday.
Bankverbindung: <iban AT001904300234573201>
Rent goes to <iban ES00 2100 0418 4502 0005 1332>.
The patient, born <birth_date 03/07/1962>, was discharged.
Geburtsdatum: <birth_date 29.02.1988>
Place and date of birth: Leeds, <birth_date 1975-11-30>
Née le <birth_date 05/12/2001> à Lille.
Logins came from <ip 2001:db8:85a3::8a2e:370:7334> overnight.
The router answers on <ip fe80::1ff:fe23:4567:890a>.
Send it to <email zoë.müller@example.de> instead.
Reach the editor: <email desk (at) example (dot) net>
Years 1990 1991 1992 1993
Revenue rose to 1 234 567 890
Patent US 2012/0123456
The games were held in 2004 2008 2012 2016 and again later.
Buffer sizes: 1024 2048 4096 8192
Die Stadt hat 3.645.000 Einwohner.
La dette atteint 2 950 000 000 euros.
The distance is 149597870 km on average.
Light covers 299 792 458 metres each second.
The counter stood at 4294967295 before it wrapped.
Unix time 1700000000 fell in November.
See Regulation 2016/679 and Directive 95/46/EC.
The preprint is arXiv:2103.14030 and its DOI 10.1000/182.
Cited in volume 12, pages 1123-1145.
The bug is tracked as CVE-2021-44228.
Your parcel's tracking code is 9400 1000 0000 0000.
My booking reference is 8812345678.
The serial number 123-45-6789 is stamped on the frame.
We meet on 12/05/2024 from 09.30-11.00.
The treaty was signed on 28.06.1919 at the palace.
The summit lies at 27.9881 86.9250 on the map.
The lottery drew 04 11 23 35 42 last night.
The match ended 6-4 3-6 7-5.
Mail it to Springfield, IL 62704-1234.
Build 10.0.19041 fixed it.
ISSN 2049-3630 is the journal's.
The law is Public Law 107-347.
The alarm rang at 06:45:00 sharp.
The prime 2147483647 fits in a word.
Prices run from 1500-2500 a month.
""".strip().split("\n")

_ANNOTATION_PATTERN = re.compile(r"<(\w+) ([^>]+)>")


def parse_labelled_sentences() -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Return each sentence with its annotation markup stripped, along with its ground-truth spans."""
    return [
        (
            _ANNOTATION_PATTERN.sub(r"\2", sentence),
            [
                (m[1], m.start(), m.start() + len(m[2]))
                for m in _ANNOTATION_PATTERN.finditer(sentence)
            ],
        )
        for sentence in _SENTENCES
    ]
