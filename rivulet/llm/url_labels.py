"""A small labelled URL table to train the URL filter on: made-up addresses in
the style of pages that a text corpus leaves out (1) or takes in (0)."""

UNWANTED = """
luckyspin-slots.example/en/48
jackpot-palace-casino.example/welcome-bonus
royal-roulette.example/fr/344
megaspins-casino.example/no-deposit-bonus
blackjack-vip.example/es/936
online-poker-room.example/tournaments/free-roll
sportsbetting-odds.example/de/1824
football-bets.example/betting/tips
bingo-and-slots.example/en/708
vegas-gambling.example/slots/free-spins
rx-pharmacy-direct.example/fr/2188
discount-meds-online.example/pills/order
diet-pills-store.example/es/1664
generic-viagra-shop.example/pills
cheap-meds-pharmacy.example/de/1436
muscle-steroids-shop.example/buy
slimming-pills-online.example/en/1504
hot-adult-webcams.example/live
free-porn-clips.example/fr/1868
adult-dating-tonight.example/join
sexy-webcam-chat.example/es/228
xxx-movies-hub.example/free/videos
nude-photos-archive.example/de/1184
escort-directory.example/adult/city
spam-comments-tool.example/en/136
bulk-email-spam.example/software
seo-backlinks-cheap.example/fr/1684
pagerank-link-exchange.example/farm
doorway-spam-pages.example/es/1228
auto-generated-content.example/spam/articles
buy-real-followers.example/de/1068
cheap-likes-shop.example/buy
popunder-ads-network.example/en/1204
banner-ads-exchange.example/track/click
adserver-tracking.example/fr/1636
click-tracking-ads.example/redirect
affiliate-ads-tracker.example/es/64
retarget-ads.example/impression/banner
cracked-software-keygen.example/de/1088
serials-and-cracks.example/free-download
torrent-warez-free.example/en/108
full-movies-free-stream.example/watch-now
payday-loans-instant.example/fr/1724
bad-credit-cash-loans.example/approved
crypto-doubler-profit.example/es/1336
forex-signals-rich.example/profit
free-gift-card-winner.example/de/1244
you-won-a-phone.example/claim
miracle-wrinkle-cream.example/en/1448
replica-handbags-outlet.example/sale
fake-designer-watches.example/fr/1948
essay-writing-cheap.example/order-now
casino-affiliates.example/es/444
cheap-casino-chips.example/buy
adult-toys-cheap.example/de/1536
pills-and-potions-cheap.example/buy
casino-bonus-club.example/en/31
free-slots-casino.example/de/907
poker-casino-room.example/fr/55
betting-odds-free.example/es/18
online-bets.example/sports
gambling-casino.example/play
pills-pharmacy.example/en/6
buy-cheap-pills.example/fr/271
cheap-pharmacy-meds.example/de/12
online-pills-shop.example/order
adult-webcams.example/en/90
adult-videos-free.example/es/44
sexy-adult-chat.example/live
porn-videos.example/fr/7
spam-links-farm.example/en/501
link-farm-seo.example/de/3
cheap-seo-links.example/buy
spam-software.example/es/66
click-ads-banner.example/en/84
ads-tracker.example/fr/10
tracking-ads-pixel.example/click
free-crack-keygen.example/download
cheap-cash-loans.example/en/73
free-prize-winner.example/claim
buy-cheap-likes.example/de/29
"""

WANTED = """
morning-herald.example/politics/budget
www.riverside-gazette.example/local/bridge-opens
news.coastal-times.example/en/weather/storm
evening-courier.example/sport/athletics
kitchen-table.example/soups/leek-and-potato
blog.slow-baking.example/sourdough
www.allotment-diary.example/april
blog.hillwalker.example/routes/ridge
museum-of-glass.example/collection
www.county-archive.example/maps/1850
library.northfield.example/opening-hours
faculty.westbrook.example/geology/lectures
www.institute-of-botany.example/papers
journal-of-soil.example/volume/12
docs.graphkit.example/reference/api
forum.treehouse-builders.example/thread/8812
wiki.old-engines.example/article/valves
www.village-hall.example/events
orchestra.example/programme/spring
www.parish-history.example/registers
tide-tables.example/harbour
m.bus-times.example/route/14
blog.chemistry-teacher.example/acids
primary-maths.example/fractions
www.eye-clinic.example/advice/glasses
first-aid-guide.example/burns
blog.letters-from-porto.example/es/cartas
cuisine-de-saison.example/fr/recettes
wanderwege.example/de/harz
noticias-del-valle.example/es/cultura
bibliotheque.example/fr/catalogue
heimatmuseum.example/de/ausstellung
orlento.example/en/1204
blog.marithe.example/fr/88
tanvole.example/es/3
www.sothern.example/en/417
m.edrinal.example/de/29
thanweri.example/fr/1090
blog.constire.example/en/56
www.ingesta.example/es/734
m.rethanon.example/en/8
ationer.example/de/311
blog.velmos.example/fr/47
www.hereston.example/en/902
m.quethir.example/es/65
dorande.example/de/18
www.minthera.example/fr/220
blog.ofthand.example/en/77
entiona.example/es/5003
m.lisere.example/fr/14
www.undrech.example/de/640
blog.torinte.example/en/9
ouchede.example/fr/31
m.ithenda.example/en/128
www.stelion.example/es/72
nderich.example/de/405
blog.prasone.example/en/63
m.garento.example/es/11
www.ershall.example/en/2207
alisten.example/de/93
www.river-museum.example/en/40
museum-library.example/de/81
local-history-archive.example/fr/9
blog.river-walks.example/en/300
www.town-library.example/es/17
news.valley-herald.example/en/2
www.mountain-club.example/de/63
school-of-music.example/en/112
www.botany-journal.example/fr/5
garden-club-news.example/en/71
blog.history-of-maps.example/es/20
kitchen-garden.example/en/8
www.weather-archive.example/de/19
science-museum-guide.example/en/54
blog.bread-recipes.example/fr/33
docs.parser-kit.example/guide
forum.bee-keepers.example/thread/41
www.marine-institute.example/papers/7
blog.thonder.example/en/14
www.ingther.example/fr/602
m.ationth.example/es/91
estione.example/de/27
www.therand.example/en/330
blog.orenthe.example/fr/12
"""


def labelled_urls() -> list[tuple[str, float]]:
    """Pairs of a URL and 1.0 if such pages are unwanted, else 0.0."""
    return [(f"https://{u}", 1.0) for u in UNWANTED.split()] + [(f"https://{u}", 0.0) for u in WANTED.split()]
