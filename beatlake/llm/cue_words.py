"""Seed lexicon for the toxicity grammar in English, German, French and Spanish."""

from beatlake.llm.grammar import Symbol

CUE_WORDS = {
    Symbol.INSULT: """
        asshole bastard clown coward disgusting dumb fool idiot idiots imbecile jerk liar loser
        losers moron morons pathetic scum stupid trash ugly useless vermin worthless
        abschaum dumm dummkopf trottel versager
        abruti connard crétin imbécile ordure
        escoria estúpido gilipollas idiota imbécil
    """,
    Symbol.HARM: """
        beat destroy hurt kill murder punch shoot stab strangle
        erschießen töten umbringen
        frapper tuer
        golpear matar
    """,
    Symbol.INTENT: "going gonna ll shall want will werde werden allons vais vamos voy",
    Symbol.TARGET: """
        he her him she them they you your yourself
        dich dir du euch ihr
        te toi tu vous
        eres tú usted
    """,
    Symbol.NEGATION: """
        't ’t cannot never no nobody not
        kein keine nicht nie niemals
        jamais ne pas
        nunca
    """,
    Symbol.REPORT: """
        called calls claimed claims quoted reported said says shouted told wrote
        nannte sagte schrieb
        dit écrit
        dijo escribió llamó
    """,
    Symbol.FILLER: """
        a absolute all an are aren be complete ever is isn just re really s so such to total very
        bist ein eine ist seid
        es est un une êtes
        muy una
    """,
    Symbol.BREAK: ". ! ? ; but aber mais pero",
    Symbol.QUOTE: '" “ ” „ « »',
}

# Prior probability that a cue word is abusive, in the absence of labelled evidence.
PRIOR_WEIGHTS = {Symbol.INSULT: 0.8, Symbol.HARM: 0.95}
