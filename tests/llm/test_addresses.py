"""The vocabulary for addresses: inflected forms, other languages, compounds, and harmless look-alikes."""

from __future__ import annotations

from ledgerflow.llm import urls


def test_forms_and_languages(spark):
    bad = ["casinos.org/", "a.org/porno", "a.org/gambling/odds", "slots.org/bonus", "a.org/sexy-escorts/1",
           "a.org/gl%C3%BCcksspiel-bonus", "a.org/apuestas/poker", "a.org/buy-viagra-now", "a.org/viagra/cialis",
           "a.org/prostituées", "onlinecasino24.org/", "a.org/gratuit-rencontres", "a.org/kredite/billig"]
    good = ["essex.org/", "a.org/specialist", "pornichet.org/plage", "a.org/farm", "a.org/free", "a.org/slotted-spoon", "a.org/analysis", "a.org/loans/loan-7", "a.org/?date=1&slot=2&serial=3"]
    rows = spark.createDataFrame([(i, f"http://{u}") for i, u in enumerate(bad + good)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.filtered(rows).select("page_id", "address.verdict").collect()}
    assert [got[i] for i in range(len(got))] == ["block"] * len(bad) + ["allow"] * len(good)


HARMLESS = """
college.edu/adult-education clinic.org/appointments/slots hospital.org/medicines/tramadol help.org/stop-spam
museum.org/collection/nude-studies library.org/free-books school.edu/girls-win-prize shop.com/cheap-flights bank.com/loans/home
pharmacy.com/pills/aspirin police.uk/escort-vehicles cars.com/ford/escort/1998 rugby.org/positions/hooker news.com/malware-phishing
security.org/ransomware-botnet-report health.gov/sex-education sussex.ac.uk/courses middlesex.gov/tax essex.gov.uk/bins
clinic.org/gambling-addiction charity.org/gamblers-anonymous law.org/prostitution-reform hospital.org/medicines/sildenafil
nhs.uk/medicines/valium drugs.gov/oxycodone-deaths garden.org/pussy-willow history.org/brothels-of-pompeii farm.org/organic
farmers.org/farm-subsidies theatre.org/cabaret/striptease music.org/hardcore-punk bikes.com/xxl chess.org/amateur-league
sport.org/winners-and-losers lotto.de/zahlen state.gov/lottery-results physics.edu/roulette-wheel-selection stats.edu/odds-ratio
math.org/poker-probability church.org/bingo-night hr.com/bonus-payments web.dev/webcam-api zoo.org/panda-cam docs.org/free-software
gnu.org/philosophy/free-sw.html software.org/torrent-protocol linux.org/download/torrents games.org/pirates-of-the-caribbean
dev.org/hackathon hacks.mozilla.org/2020/05 build.com/concrete/vibrators art.org/replica-vases museum.org/replicas
travel.com/cheapest-month-to-fly rezepte.de/billige-gerichte recettes.fr/pas-cher recetas.es/pastillas-de-caldo
banco.es/prestamos/hipoteca bank.de/kredite/rechner arte.fr/rencontres-photographiques arles.fr/rencontres schule.de/mädchen-fussball
jobs.com/singles-tennis-coach music.com/top-singles dating-fossils.edu/carbon wine.org/pairings/blue-cheese specialist.org/
analysis.org/data therapist.org/find pen-island.net/ expertsexchange.com/questions assassin.org/history classics.edu/latin
cockpit.org/docs peacock.com/shows hancock.gov/parks scunthorpe.gov/news cumbria.ac.uk/ document.org/cumulative titanic.org/crew
titration.edu/lab buttress.org/ pass.com/ grapefruit.org/ therapeutic.org/ rapeseed.org/oil drape.com/ snigger.org/ shitake.org/
swingers-golf-is-a-sport.org/ jazz.org/swing-dance pub.com/bets-on-rain cards.org/blackjack-rules horse.org/betting-shops-close
""".split() + [f"{host}/{path}" for host in "news.com university.edu blog.org".split() for path in """
2024/05/election-results 2023/11/interest-rates adult-literacy adults-with-autism sex-discrimination-act sexual-health same-sex-marriage
nude-colours-in-fashion naked-mole-rat erotic-poetry-of-ovid fetish-objects-in-anthropology voyeur-in-hitchcock escort-ships-of-1942
gambling-law slots-for-exam-registration time-slots jackpot-winner-donates bookmakers-predict-rain valium-history xanax-warning
steroids-in-asthma spam-filter-with-bayes how-spammers-work cracked-pavement hacking-contest winning-essay prize-giving free-speech
free-trade cheap-energy loan-words replica-of-the-ark poker-face farm-animals pills-or-placebo torrent-of-rain cam-shaft
discount-rates download/manual girls-in-science teen-readers hot-springs babe-ruth-biography amateur-astronomy""".split()]


def test_harmless_addresses_pass(spark):
    assert len(set(HARMLESS)) >= 200
    rows = spark.createDataFrame([(f"https://{u}",) for u in HARMLESS], "url string")
    assert [r.url for r in urls.filtered(rows).where("address.verdict = 'block'").select("url").collect()] == []


def test_given_pages_keep_their_verdict(spark, sf_medium):
    few = {"strict": ("adult", "casino", "spam"), "soft": ("free", "bets", "cheap", "pills"), "stems": ()}
    pages = spark.read.parquet(f"{sf_medium}/pages.parquet").select("page_id", "url")
    verdicts = [urls.filtered(pages, **terms).select("page_id", "address.verdict") for terms in (few, {})]
    assert verdicts[0].exceptAll(verdicts[1]).count() == 0
