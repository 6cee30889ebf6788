"""Words in web addresses that tell of unwanted pages, in English, German, French and Spanish.

A strict term is hardly ever used for anything else. A soft one also stands in harmless addresses, but
seldom beside another: what news, clinics, schools or shops write about every day is neither. Stems are
strict terms that count inside longer words too, so only strings that no harmless word contains belong
there.
"""

from __future__ import annotations

STRICT = {
    "pornography": """
        porn porno pornos porns pornstar pornstars xxx xxxx sexcam sexcams sexchat sexkontakte sextape sextapes sexvideo
        sexvideos hentai hentais milf milfs blowjob blowjobs handjob handjobs gangbang gangbangs bukkake creampie creampies
        deepthroat cumshot cumshots fuck fucks fucked fucking ficken fickt follando cunt cunts titties titten camgirl camgirls
        camsex livesex onlyfans upskirt
        """,
    "prostitution": """
        escortservice callgirl callgirls prostituée prostituées putas putes huren nutten
        """,
    "gambling": """
        casino casinos kasino kasinos spielautomaten spielothek sportwetten sportsbook sportsbooks tragaperras tragamonedas
        freespins free-spins online-slots
        """,
    "medicines": """
        kamagra potenzmittel buy-viagra order-viagra viagra-online buy-cialis order-cialis cialis-online buy-xanax buy-tramadol
        buy-valium buy-oxycodone buy-steroids viagra-kaufen acheter-viagra comprar-viagra
        """,
    "fraud and piracy": """
        warez keygen keygens serialz crackz fullz piratebay
        """,
}

SOFT = {
    "pornography": """
        adult adults x sex sexe sexo sexy pornographic pornography pornographie pornografie pornografia pornografía cam cams nude
        nudes nudity naked nackt nackte desnudo desnuda desnudas erotic erotica erotik erotika érotique erotique erótico erotico
        erótica horny geil geile babes fetish fetishes fetisch bdsm orgy orgies orgie orgien dildo dildos vibrator vibrators
        pussy pussies boobs tetas voyeur voyeurs striptease stripper strippers swinger swingers kinky uncensored unzensiert
        """,
    "prostitution": """
        escort escorts escorte escortes hooker hookers brothel brothels bordell bordelle burdel burdeles
        """,
    "dating": """
        singles hookup hookups flirt flirts flirten rencontre rencontres ligar partnersuche seitensprung
        """,
    "gambling": """
        slots gambling gamble gambler gamblers glücksspiel gluecksspiel glücksspiele gluecksspiele roulette blackjack baccarat
        bookmaker bookmakers bookie bookies buchmacher apuesta apuestas bet bets betting wager wagers wetten poker póquer poquer
        jackpot jackpots bingo bonus bonuses odds spins
        """,
    "medicines": """
        viagra cialis levitra sildenafil tadalafil xanax valium tramadol oxycontin oxycodone hydrocodone phentermine pill pills
        pillen pilules pastillas rezeptfrei weightloss
        """,
    "money and bargains": """
        cheap cheapest billig billige pas-cher barato barata baratos baratas free gratis gratuit gratuite gratuits gratuites
        loan loans payday kredit kredite sofortkredit préstamo préstamos prestamo prestamos replica replicas giveaway giveaways
        getrich clickbait
        """,
    "spam and piracy": """
        spam spams spammer spammers farm farms cracked torrent torrents nulled raubkopien
        """,
}

STEMS = """
casino pornhub porntube pornvid pornstar freeporn sexporn gayporn teenporn hentai blowjob gangbang camgirl escortservice
sexkontakt sexcam sexchat sexvideo sportwetten onlyfans
""".split()


def terms(by_category: dict[str, str]) -> tuple[str, ...]:
    return tuple(sorted({term for words in by_category.values() for term in words.split()}))
