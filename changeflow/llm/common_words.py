"""Words that attackers try first: common parts of passwords, then common English words, roughly by frequency."""

PASSWORD_PARTS = """
password qwerty admin welcome login letmein monkey dragon master shadow sunshine princess football baseball iloveyou
secret hello freedom whatever michael jordan superman batman trustno hunter ranger buster soccer hockey killer george
charlie andrew michelle love pepper daniel access jessica thomas summer winter spring autumn flower cheese computer
internet service server root user test guest default changeme example sample token pass word key the and you for not
your none null true false temp demo public private
""".split()

ENGLISH = """
that this with have from they will would there their what about which when make like time just know take people into year
good some could them other than then look only come over think also back after use two how our work first well way even new
want because any these give day most are was were been has had did does done said can may might must shall should very much
many more less least such same own too yet now here where why who whom whose while until before between during through
against under above below again further once both each few off down out every either neither never always often sometimes
usually rarely seldom already still almost quite rather really simply easily hardly nearly exactly actually currently
recently finally generally probably possibly perhaps maybe instead otherwise therefore however although though unless
whether without within across along around behind beside beyond despite except inside outside near since toward towards
upon something anything nothing everything someone anyone everyone nobody somebody everybody somewhere anywhere nowhere
everywhere another others himself herself itself myself yourself themselves ourselves
incorrect correct wrong right invalid valid required requested requires expired expires expiring missing empty blank unknown
known hidden visible encrypted decrypted encoded decoded hashed salted stored saved sent received shared given provided
generated created deleted removed changed updated replaced reset renewed revoked refreshed rotated issued assigned accepted
rejected refused denied granted allowed forbidden disabled enabled locked unlocked blocked protected secured secure insecure
safe unsafe strong stronger strongest weak weaker weakest simple simpler simplest simplicity complex complexity complicated
difficult difficulty easy easier easiest short shorter shortest long longer longest enough needed necessary unnecessary
optional mandatory important unimportant essential sensitive insensitive confidential personal temporary permanent
available unavailable accessible inaccessible possible impossible successful unsuccessful success failure failed failing
different similar identical unique special specific general common uncommon typical ordinary unusual obvious certain
uncertain clear unclear ready unready active inactive online offline written printed displayed shown typed entered
submitted checked verified unverified confirmed validated authenticated authorized unauthorized registered recorded logged
recovered forgotten remembered lost found stolen leaked exposed compromised cracked guessed guessable broken kept
unchanged unlimited limited restricted unrestricted supported unsupported specified unspecified defined undefined included
excluded attached embedded contained configured installed associated connected disconnected linked related based located
case letter letters number numbers digit digits character characters symbol symbols alphabet alphanumeric numeric lowercase
uppercase minimum maximum length size count amount total value values string text phrase passphrase passcode username
account accounts email address phone mobile website website's page site link browser window screen keyboard button field form
file files folder directory document documents database network router modem device machine laptop desktop tablet printer
system systems software hardware program programs application applications version feature features setting settings option
options configuration environment variable variables parameter parameters function functions method methods process
processes operation operations request requests response responses message messages error errors warning warnings problem
problems question questions answer answers solution solutions reason reasons result results issue issues detail details
information data knowledge experience practice patience persistence perseverance preparation consistency discipline
dedication determination confidence confidentiality honesty kindness happiness hard-working balance timing planning
teamwork communication cooperation collaboration understanding listening learning teaching reading writing speaking
thinking sharing caring giving keeping making taking getting going coming being having doing saying telling asking
using working playing running walking waiting watching looking finding building buying selling paying sending receiving
starting stopping opening closing moving turning changing growing following leading helping trying leaving calling
feeling becoming bringing beginning showing hearing holding standing losing meeting setting including continuing
creating allowing adding spending winning offering remembering considering appearing serving dying expecting staying
falling cutting reaching remaining suggesting raising passing requiring reporting deciding pulling cooking baking mixing
world life hand part child children woman women man men person place week month government company group fact home house
water room mother father area money story lot study book eye job business side kind head friend friends power hour game
line end member law car city community name president team minute idea body face door health art war history party morning
night evening afternoon today tomorrow yesterday tonight weekend monday tuesday wednesday thursday friday saturday sunday
january february march april june july august september october november december century moment period second third
fourth fifth three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million billion
force education foot boy girl age policy music market sense nation plan college interest death course effect class control
field development role effort rate heart drug light voice wife husband police mind price report decision son daughter view
relationship town road arm difference value building action season society tax director position player record paper
space ground event official matter center centre couple project base activity star table need court oil situation cost
industry figure street image tree cup dog cat horse bird fish animal animals plant plants food bread butter milk sugar salt
onion garlic tomato potato chicken beef sauce recipe ingredient ingredients flavor flavour vinegar lemon chocolate coffee
vanilla cinnamon temperature kitchen garden mountain river ocean island forest weather window doctor hospital patient
medicine school student students teacher university science research theory language culture religion nature energy
pressure quality quantity security safety identity authority responsibility ability possibility opportunity opportunity's
technology engineering economy economic political social international national local federal foreign military medical
financial legal natural physical human popular traditional modern recent current previous former present future original
final early late later latest earlier better best worse worst great greater greatest large larger largest small smaller
smallest big bigger biggest little high higher highest low lower lowest old older oldest young younger youngest full half
whole entire open opened close closed free busy happy sad angry afraid alone alive dead sick healthy beautiful ugly clean
dirty warm cold cool hot dry wet soft heavy dark bright deep wide narrow thick thin quick quickly slow slowly fast loud quiet
red blue green yellow black white brown orange purple silver golden pink grey gray gold rich poor cheap expensive
wonderful terrible horrible amazing incredible interesting boring exciting surprising surprisingly disappointing
serious funny strange perfect perfectly imperfect complete completely incomplete partial partially particular particularly
especially automatically manually directly indirectly immediately eventually frequently regularly occasionally properly
correctly incorrectly securely safely separately together apparently obviously certainly definitely absolutely relatively
meaningless useless useful helpful harmless harmful careful careless powerful powerless endless priceless worthless
responsible reliable unreliable reasonable unreasonable acceptable unacceptable suitable comfortable uncomfortable
independent dependent consistent inconsistent efficient inefficient sufficient insufficient convenient inconvenient
appropriate inappropriate accurate inaccurate adequate inadequate legitimate immediate intermediate ultimate
become became begin began begun bring brought build built buy bought call called catch caught choose chose chosen consider
considered continue continued cut deal decide decided describe described develop developed die died discover discovered draw
drawn drive driven eat eaten expect expected explain explained fall fallen feel felt fight fill filled find finish finished fit
follow followed forget forgot gave get got gone grow grown happen happened hear heard held help helped hit hold hope hoped hurt
improve improved include increase increased intend intended join joined keep laugh lead learn learned learnt leave left let lie
listen live lived lose made mean meant measure meet mention mentioned move moved offer offered pay paid pick play played
point prepare prepared prevent prevented produce produced protect prove proven pull push put raise raised reach reached read
realize realized receive recognize recognized reduce reduced remain remained remember remove repeat repeated replace reply
report reported represent reveal revealed run save say see seen seem seemed sell send serve served set share show sing sit
sleep sold sound speak spoken spend spent stand start started state stay step stop stopped suggest suggested support suppose
supposed talk teach taught tell told thank thanks thought throw touch train travel treat treated tried try turn turned
understand understood used visit wait walk wanted watch wear win wish wonder worked worry write wrote
attack attacker attackers attempt attempts break breach breached certificate client code codes command connection cookie
credential credentials crack dictionary encryption decryption firewall hacker hackers hacked handshake hash install key
keyring keychain login malware manager memory module object output package password-protected permission permissions phishing
platform plaintext policy policies port profile protocol provider query random randomly register registration release
repository resource script search section server session sessions shell signature signed source standard status storage
structure target task template terminal thread transfer type types update upload download username users validation vault
verification virus vulnerability vulnerable administrator authentication authorization organization organisation department
management manager's customer customers employee employees colleague colleagues developer developers engineer support's
necessarily approximately respectively respective equivalent alternative alternatively corresponding following preceding
self-explanatory self-evident case-sensitive case-insensitive up-to-date out-of-date state-of-the-art well-known long-lived
short-lived one-time two-factor multi-factor read-only write-only time-limited hard-coded hardcoded auto-generated
isn't wasn't doesn't don't can't won't didn't aren't couldn't shouldn't wouldn't hasn't haven't that's there's it's you're
ing tion tions ness able ible ment ments less ful ous ally ity est ers ism ist ive ize ise ized ised ation ations ship hood ward
anti auto counter dis inter micro mid mis multi non over post pre pro semi sub super tele trans ultra under
""".split()

#: Every word once, the commonest first.
COMMON_WORDS = tuple(dict.fromkeys(PASSWORD_PARTS + ENGLISH))
