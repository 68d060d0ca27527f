"""Category classification rules as data, compiled to built-in expressions.

A profile is an ordered list of rules; the first rule with a term found in
the upper-cased name wins. Terms match as whole words or phrases (Unicode
word boundaries). A term ending in ``…`` needs no boundary after it, and a
``␣`` stands for one required white-space character. The vocabularies are
the business rules of the catalogue and are kept verbatim, including terms
that can never match (accented terms against normalised names, the
lower-case ``CEbola``, the corrupted ``MA�A``), so that results agree
with the catalogue as it was classified before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gondola.functions.text import whitespace_class


@dataclass(frozen=True)
class Rule:
    category_id: int
    terms: tuple[str, ...]
    # Optional terms that veto the rule: when one occurs the rule is skipped
    # and the next rule is tried.
    unless: tuple[str, ...] = ()
    # True when ``unless`` terms are plain substrings rather than words.
    unless_substring: bool = False


def _rules(*specs) -> tuple[Rule, ...]:
    out = []
    for spec in specs:
        cat, terms, *rest = spec
        opts = rest[0] if rest else {}
        out.append(Rule(cat, tuple(terms.split("|")), **opts))
    return tuple(out)


# Catalogue sync: terms searched in the normalised name.
SYNC_RULES = _rules(
    (10, "BISCOITO|BOLACHA|SALGADINHO|CHIPS|SNACKS|TORRESMO|AMENDOIM|CHOCOLATE|BALAS|PIRULITO|CHICLETE|BOMBOM|WAFER|WAFFER|GOMA|DOCE|GELEIA|GOIABADA|MARSHMALLOW|CONFEITO|GRANULADO"),
    (7, "ARROZ|FEIJÃO|FEIJAO|FARINHA|FARELO|FUBÁ|FUBA|AÇÚCAR|ACUCAR|ADOCANTE|CAFÉ|CAFE|MACARRÃO|MACARRAO|ESPAGUETE|LAMEN|MIOJO|LENTILHA|ERVILHA|GRÃO DE BICO|GRAO DE BICO|SOJA"),
    (1, "LEITE|QUEIJO|MANTEIGA|MARGARINA|IOGURTE|REQUEIJÃO|REQUEIJAO|MUÇARELA|MUCARELA|PRATO|MINAS|CHEDDAR|RICOTA|COTAGE|CREME DE LEITE|CREME DELEITE|NATA|COALHADA"),
    (2, "CARNE|FRANGO|PEIXE|BOVINO|SUÍNO|SUINO|PICANHA|ALCATRA|COXÃO|COXAO|LINGUIÇA|LINGUICA|SALSICHA|HAMBURGUER|BACON|PERNIL|LOMBO|PEITO DE FRANGO|COSTELA|CORDEIRO|BISTECA"),
    (4, "SABÃO|SABAO|SABONETE|DETERGENTE|SHAMPOO|CONDICIONADOR|DESODORANTE|ALVEJANTE|ÁGUA SANITÁRIA|AGUA SANITARIA|DESINFETANTE|INSETICIDA|AMACIANTE|LIMPADOR|ESPONJA|ESCOVA DENTAL|PASTA DENTAL|CREME DENTAL|FRALDA|ABSORVENTE|PAPEL HIGIÊNICO|PAPEL HIGIENICO|PAPEL TOALHA|LENÇO|LENCO UMEDECIDO|HIDRATANTE|PERFUME|COLÔNIA|COLONIA|PROTETOR SOLAR|LÂMINA|LAMINA|APARELHO DE BARBEAR|BARBEAR"),
    (6, "BANANA|MAÇÃ|MAÇA|LARANJA|UVA|MAMÃO|MAMAO|ABACAXI|MELANCIA|MELÃO|MELAO|ALFACE|TOMATE|CEBOLA|BATATA|CENOURA|CHUCHU|ABOBRINHA|VAGEM|BRÓCOLIS|BROCOLIS|COUVE|ESPINAFRE|ALHO|ABÓBORA|ABOBORA|BERINJELA|PIMENTÃO|PIMENTAO|REPOLHO|BETERRABA|MANDIOCA|AIPIM|INHAME|CARÁ|CARA"),
    (3, "ÁGUA|AGUA|REFRIGERANTE|SUCO|CERVEJA|VINHO|ENERGÉTICO|ENERGETICO|ISOTÔNICO|ISOTONICO|CHÁ|CHA|BEBIDA|CAPSULA"),
    (5, "PÃO|PAO|PÃO DE QUEIJO|PAO DE QUEIJO|BISNAGA|BAGUETE|BROA|CROISSANT|BOLO|TORRADA|SONHO"),
    (8, "SORVETE|PIZZA|LASANHA|NUGGETS|BATATA FRITA|HAMBÚRGUER CONGELADO|HAMBURGUER CONGELADO"),
    (4, "DOG|CAT|CAES|GATO|RACAO|RAÇÃO|PET|PETS|AREIA DE GATO|OSSINHO"),
)

# Migration: terms searched in the upper-cased accented name. The drinks
# rule is vetoed by milk powders and creams, which the dairy rule already
# takes first.
MIGRATION_RULES = _rules(
    (7, "ARROZ|FEIJÃO|FEIJAO|FARINHA|AÇÚCAR|ACUCAR|CAFÉ|CAFE|MACARRÃO|MACARRAO|FUBÁ|FUBA|LENTILHA|ERVILHA|SOJA|GRÃO DE BICO|GRAO DE BICO"),
    (1, "LEITE|QUEIJO|MANTEIGA|IOGURTE|CREME DE LEITE|REQUEIJÃO|REQUEIJAO|MUÇARELA|MUCARELA|PRATO|MINAS|CHEDDAR|RICOTA|COTAGE"),
    (2, "CARNE|FRANGO|PEIXE|BOVINO|SUÍNO|SUINO|FILE|FILÉ|PICANHA|ALCATRA|COXÃO|COXAO|PATINHO|MAMINHA|ACÉM|ACEM|PALETA|LINGUIÇA|LINGUICA|SALSICHA|HAMBURGUER|BISTECA|COSTELA|CORDEIRO"),
    (3, "ÁGUA|AGUA|REFRIGERANTE|SUCO|CERVEJA|VINHO|ENERGÉTICO|ENERGETICO|ISOTÔNICO|ISOTONICO|CHÁ|CHA|LEITE|NÉCTAR|NECTAR",
     {"unless": ("LEITE EM PÓ", "LEITE EM PO", "LEITE CONDENSADO", "CREME DE LEITE")}),
    (4, "SABÃO|SABAO|SABONETE|DETERGENTE|DESODORANTE|SHAMPOO|CONDICIONADOR|ESCOVA DENTAL|PASTA DENTAL|CREME DENTAL|FRALDA|ABSORVENTE|PAPEL HIGIÊNICO|PAPEL HIGIENICO|LENÇO|LENCO|ALVEJANTE|ÁGUA SANITARIA|AGUA SANITARIA|DESINFETANTE|INSETICIDA|AMACIANTE|ESPONJA|LIMPADOR|SABÃO EM PÓ|SABAO EM PO|DETERGENTE EM PÓ"),
    (5, "PÃO|PAO|PÃO DE QUEIJO|PAO DE QUEIJO|BISNAGA|BAGUETE|BROA|CROISSANT|BOLO|TORRADA|SONHO|PÃO FRANCÊS|PAO FRANCES"),
    (6, "BANANA|MAÇÃ|MAÇA|LARANJA|UVA|MAMÃO|MAMAO|ABACAXI|MELANCIA|ALFACE|TOMATE|CEBOLA|BATATA|CENOURA|CHUCHU|ABOBRINHA|VAGEM|BRÓCOLIS|BROCOLIS|COUVE|ESPINAFRE|ALHO"),
    (8, "SORVETE|PIZZA|LASANHA|NUGGETS|BATATA FRITA|HAMBÚRGUER CONGELADO|HAMBURGUER CONGELADO"),
)

# First repair profile: the main rules, then the extra rules. The coffee
# rule is skipped when the name contains LEITE or CREME anywhere.
REPAIR_V1_RULES = _rules(
    (7, "ARROZ|FEIJÃO|FEIJAO"),
    (7, "FARINHA|FARELO|FUBÁ|FUBA"),
    (7, "AÇÚCAR|ACUCAR|ADOCANTE"),
    (7, "CAFÉ|CAFE", {"unless": ("LEITE", "CREME"), "unless_substring": True}),
    (7, "MACARRÃO|MACARRAO|ESPAGUETE|LAMEN|MIOJO"),
    (7, "LENTILHA|ERVILHA|GRÃO DE BICO|GRAO DE BICO|SOJA"),
    (7, "ÓLEO|AZEITE|VINAGRE|MOLHO|MAIONESE|KETCHUP|MOSTARDA|TEMPERO|CALDO"),
    (7, "SAL|ORÉGANO|OREGANO|CANELA|CURRY|COM|PÁPRICA|PAPRICA|CEBOLA EMPANADA"),
    (7, "SOPA|CREME DE CEbola|CREME DE CEBOLA"),
    (7, "LEITE EM PÓ|LEITE EM PO|LEITE CONDENSADO"),
    (1, "LEITE|QUEIJO|MANTEIGA|MARGARINA|IOGURTE|REQUEIJÃO|REQUEIJAO"),
    (1, "CREME DE LEITE|CREME DELEITE|MUÇARELA|MUCARELA|PRATO|MINAS|CHEDDAR|RICOTA|COTAGE"),
    (1, "IOGURTE|YOGURTE|COALHADA|NATA"),
    (2, "CARNE|FRANGO|PEIXE|BOVINO|SUÍNO|SUINO|FILE|FILÉ|PICANHA|ALCATRA|COXÃO|COXAO"),
    (2, "PATINHO|MAMINHA|ACÉM|ACEM|PALETA|LINGUIÇA|LINGUICA|SALSICHA|HAMBURGUER"),
    (2, "BISTECA|COSTELA|CORDEIRO|BACON|PERNIL|LOMBO|PEITO DE FRANGO|ASA"),
    (3, "ÁGUA|AGUA|REFRIGERANTE|SUCO|CERVEJA|VINHO|ENERGÉTICO|ENERGETICO|ISOTÔNICO|ISOTONICO|CHÁ|CHA"),
    (4, "SABÃO|SABAO|SABONETE|DETERGENTE|DESODORANTE|SHAMPOO|CONDICIONADOR"),
    (4, "ESCOVA DENTAL|PASTA DENTAL|CREME DENTAL|FRALDA|ABSORVENTE"),
    (4, "PAPEL HIGIÊNICO|PAPEL HIGIENICO|PAPEL TOALHA|LENÇO|LENCO UMEDECIDO"),
    (4, "ALVEJANTE|ÁGUA SANITÁRIA|AGUA SANITARIA|DESINFETANTE|INSETICIDA|AMACIANTE|LIMPADOR|DESINFETANTE|ESPONJA"),
    (4, "SABÃO EM PÓ|SABAO EM PO|DETERGENTE EM PÓ|DETERGENTE EM PO|LAVA ROUPAS"),
    (4, "HIGIENE|BELEZA|COSMÉTICO|COSMETICO|PERFUME|COLÔNIA|COLONIA|PROTETOR SOLAR"),
    (4, "LÂMINA|LAMINA|APARELHO DE BARBEAR|BARBEAR|CREME DE BARBEAR"),
    (5, "PÃO|PAO|PÃO DE QUEIJO|PAO DE QUEIJO|BISNAGA|BAGUETE|BROA|CROISSANT|BOLO|TORRADA|SONHO"),
    (6, "BANANA|MAÇÃ|MA�A|LARANJA|UVA|MAMÃO|MAMAO|ABACAXI|MELANCIA|MELÃO|MELAO"),
    (6, "ALFACE|TOMATE|CEBOLA|BATATA|CENOURA|CHUCHU|ABOBRINHA|VAGEM|BRÓCOLIS|BROCOLIS|COUVE|ESPINAFRE|ALHO"),
    (6, "ABÓBORA|ABOBORA|BERINJELA|PIMENTÃO|PIMENTAO|REPOLHO|BETERRABA|MANDIOCA|AIPIM|INHAME|CARÁ|CARA"),
    (8, "SORVETE|PIZZA|LASANHA|NUGGETS|BATATA FRITA|HAMBÚRGUER CONGELADO|HAMBURGUER CONGELADO"),
    (10, "BISCOITO|BOLACHA|SALGADINHO|CHIPS|SNACKS|TORRESMO|AMENDOIM"),
    (10, "CHOCOLATE|BALAS|PIRULITO|CHICLETE|GOMA|DOCE|BOMBOM|WAFFER|WAFER|MARMITA"),
    (4, "PET|RAÇÃO|RACAO|GATO|CACHORRO|AREIA DE GATO|OSSINHO"),
    # Extra rules, tried after the main ones.
    (7, "MAC.…"),
    (7, "MAC INST…"),
    (2, "CHICKEN"),
    (3, "BEBIDA"),
    (4, "DOG"),
    (4, "CAT"),
    (10, "GELEIA"),
    (10, "MOCOTO"),
    (3, "CAPSULA"),
    (1, "PROVOLONE"),
    (7, "MASSA"),
    (7, "TALHARIM|RONDELLI|CAPELETTI|RAVIOLI|CANELONE|LASANHA"),
    (9, "ÓLEO LUB"),
    (4, "LOÇÃO|LOCAO|CREME HIDRATANTE|HIDRATANTE CORPORAL"),
    (4, "CONDICIONA…"),
    (4, "SHAMPOO"),
)

# Second repair profile: savoury snacks come before dairy; bare coffee and
# milk need a following white-space character.
REPAIR_V2_RULES = _rules(
    (7, "ARROZ|FEIJÃO|FEIJAO"),
    (7, "FARINHA|FARELO|FUBÁ|FUBA"),
    (7, "AÇÚCAR|ACUCAR|ADOCANTE"),
    (7, "CAFÉ␣…|CAFE␣…"),
    (7, "MAC.…"),
    (7, "MAC INST…"),
    (7, "MACARRAO"),
    (7, "MACARRÃO"),
    (7, "ESPAGUETE|LAMEN|MIOJO"),
    (7, "LENTILHA|ERVILHA|GRÃO DE BICO|GRAO DE BICO|SOJA"),
    (7, "ÓLEO|AZEITE|VINAGRE|MOLHO|MAIONESE|KETCHUP|MOSTARDA|TEMPERO|CALDO"),
    (7, "SAL|ORÉGANO|OREGANO|CANELA|CURRY|PÁPRICA|PAPRICA|CEBOLA EMPANADA"),
    (7, "SOPA|CREME DE CEBOLA"),
    (7, "LEITE EM PÓ|LEITE EM PO|LEITE CONDENSADO"),
    (10, "SALGADINHO|CHIPS|SNACKS|TORRESMO|AMENDOIM"),
    (1, "LEITE␣…|QUEIJO|MANTEIGA|MARGARINA|IOGURTE|REQUEIJÃO|REQUEIJAO"),
    (1, "CREME DE LEITE|MUÇARELA|MUCARELA|PRATO|MINAS|CHEDDAR|RICOTA"),
    (2, "CARNE|FRANGO|PEIXE|BOVINO|SUÍNO|SUINO|PICANHA|ALCATRA|LINGUIÇA|LINGUICA|SALSICHA|HAMBURGUER"),
    (2, "BACON|PERNIL|LOMBO|PEITO DE FRANGO|COSTELA|CORDEIRO"),
    (2, "CHICKEN"),
    (3, "ÁGUA|AGUA|REFRIGERANTE|SUCO|CERVEJA|VINHO|ENERGÉTICO|ENERGETICO|ISOTÔNICO|ISOTONICO|CHÁ|CHA"),
    (3, "BEBIDA"),
    (3, "CAPSULA"),
    (4, "SABÃO|SABAO|SABONETE|DETERGENTE|DESODORANTE|SHAMPOO|CONDICIONADOR"),
    (4, "ESCOVA DENTAL|PASTA DENTAL|CREME DENTAL|FRALDA|ABSORVENTE"),
    (4, "PAPEL HIGIÊNICO|PAPEL HIGIENICO|PAPEL TOALHA|LENÇO|LENCO"),
    (4, "ALVEJANTE|ÁGUA SANITÁRIA|AGUA SANITARIA|DESINFETANTE|INSETICIDA|AMACIANTE|LIMPADOR|ESPONJA"),
    (4, "SABÃO EM PÓ|SABAO EM PO|LAVA ROUPAS"),
    (4, "HIDRATANTE|PERFUME|COLÔNIA|COLONIA|PROTETOR SOLAR"),
    (4, "LÂMINA|LAMINA|APARELHO DE BARBEAR|BARBEAR"),
    (4, "DOG|CAT|CAES|GATO|RACAO|PET|PETS"),
    (5, "PÃO|PAO|PÃO DE QUEIJO|PAO DE QUEIJO|BISNAGA|BAGUETE|BROA|CROISSANT|BOLO|TORRADA"),
    (6, "BANANA|MAÇÃ|MA�A|LARANJA|UVA|MAMÃO|MAMAO|ABACAXI|MELANCIA|MELÃO|MELAO"),
    (6, "ALFACE|TOMATE|CEBOLA|BATATA|CENOURA|CHUCHU|ABOBRINHA|VAGEM|BRÓCOLIS|BROCOLIS|COUVE|ESPINAFRE|ALHO"),
    (8, "SORVETE|PIZZA|LASANHA|NUGGETS|BATATA FRITA"),
    (10, "BISCOITO|BOLACHA|SALGADINHO|CHOCOLATE|BALAS|PIRULITO|CHICLETE|GOMA|DOCE|BOMBOM|WAFER|WAFFER"),
    (10, "GELEIA|GOIABADA|MARSHMALLOW|CONFEITO|GRANULADO"),
)

PROFILES = {
    "sync": SYNC_RULES,
    "migration": MIGRATION_RULES,
    "v1": REPAIR_V1_RULES,
    "v2": REPAIR_V2_RULES,
}

# Shelf-label keys searched as substrings of the lower-cased label, in order
# (catalogue sync).
LABEL_SUBSTRINGS = [
    ("acougue", 2), ("acougue-47", 2),
    ("bebidas", 3), ("bebidas alcoolicas", 3), ("bebidas alcoólicas", 3), ("bebidas-alcoolicas", 3),
    ("agua", 3), ("cerveja", 3), ("sucos", 3),
    ("frios e laticinios", 1), ("frios laticinios", 1), ("frios e congelados", 1), ("frios", 1),
    ("hortifruti", 6), ("hortifrutigranjeiro", 6), ("hortifrutigranjeiro-1", 6),
    ("frutas e verduras", 6), ("hortifrúti", 6),
    ("higiene e beleza", 4), ("higiene beleza", 4), ("higiene-beleza", 4),
    ("higiene", 4), ("limpeza", 4), ("petshop", 4), ("pet shop", 4),
    ("mundo pet", 4), ("mamae e bebe", 4),
    ("mercearia", 9), ("padaria", 5), ("padaria-50", 5),
    ("congelados", 8), ("congelados-6", 8),
    ("bazar", 9), ("magazine", 9), ("magazine-16", 9),
    ("utilidades", 9), ("lanchonete", 9),
    ("cafe da manha", 7), ("café da manhã", 7), ("cafe-da-manha", 7),
    ("cafe", 7), ("café", 7), ("graos", 7), ("saudaveis organicos", 7),
    ("biscoitos salgadinhos", 10), ("doces sobremesas", 10),
    ("biscoitos", 10), ("doces", 10),
    ("peixaria", 2), ("peixaria-82", 2),
    ("carnes aves peixes", 2), ("carnes", 2),
]

# Exact shelf labels (migration).
LABEL_EXACT = {
    "laticinios": 1, "frios e laticinios": 1, "frios-laticinios": 1, "frios": 1,
    "frios e congelados": 1, "frios laticinios": 1,
    "acougue": 2, "acougue-47": 2, "carnes aves peixes": 2, "carnes": 2,
    "peixaria-82": 2, "peixaria": 2,
    "bebidas": 3, "bebidas alcoolicas": 3, "bebidas alcoólicas": 3,
    "bebidas-alcoolicas": 3, "agua": 3, "cerveja": 3, "sucos": 3,
    "higiene": 4, "higiene e beleza": 4, "higiene-beleza": 4, "limpeza": 4,
    "petshop": 4, "mundo pet": 4, "mamae e bebe": 4,
    "padaria": 5, "padaria-50": 5,
    "hortifruti": 6, "hortifrutigranjeiro-1": 6, "frutas e verduras": 6, "hortifrúti": 6,
    "cafe da manha": 7, "café da manhã": 7, "cafe-da-manha": 7, "cafe": 7,
    "café": 7, "graos": 7,
    "mercearia": 9, "congelados": 8, "congelados-6": 8,
    "bazar": 9, "magazine-16": 9, "utilidades": 9,
    "saudaveis organicos": 7,
    "biscoitos salgadinhos": 10, "doces sobremesas": 10, "biscoitos": 10, "doces": 10,
    "lanchonete": 9,
}

# Integer shelf codes of one feed market (migration).
LABEL_INTEGER_CODES = {
    4112: 7, 2015: 3, 3382: 4, 1348: 4, 1292: 9, 1009: 1, 1072: 7,
    576: 8, 823: 4, 425: 4, 314: 2, 249: 6, 419: 9,
}

# Zero-padded shelf codes of the GraphQL market (migration).
LABEL_PADDED_CODES = {
    "012": 7, "002": 3, "003": 3, "010": 6, "005": 2, "008": 1, "006": 8,
    "009": 4, "011": 4, "004": 10, "007": 10, "015": 5, "016": 7, "001": 9,
    "014": 4,
}

# Product types by category id, then by label substrings in group order.
TYPE_BY_CATEGORY = {2: "acougue", 5: "padaria", 6: "hortifruti"}
TYPE_BY_LABEL = [
    ("acougue", ("acougue", "carne", "peixe")),
    ("padaria", ("padaria", "pao", "pão")),
    ("hortifruti", ("hortifruti", "fruta", "verdura")),
    ("lanchonete", ("lanchonete",)),
]
DEFAULT_TYPE = "industrializado"

_REGEX_META = set(".^$|?*+()[]{}\\")


def _escape(term: str) -> str:
    return "".join("\\" + c if c in _REGEX_META else c for c in term)


def term_pattern(term: str) -> str:
    """Regex of one vocabulary term with its boundary convention."""
    open_end = term.endswith("…")
    core = term[:-1] if open_end else term
    parts = core.split("␣")
    body = (whitespace_class()).join(_escape(p) for p in parts)
    return body if open_end else body + r"\b"


def rule_pattern(terms) -> str:
    return r"(?U)\b(?:" + "|".join(term_pattern(t) for t in terms) + ")"


def classify_by_name(name: Column, rules) -> Column:
    """Category id of the first rule whose term occurs in ``name``; else null."""
    result = None
    for rule in rules:
        cond = name.rlike(rule_pattern(rule.terms))
        if rule.unless:
            if rule.unless_substring:
                veto = None
                for t in rule.unless:
                    hit = F.instr(name, t) > 0
                    veto = hit if veto is None else veto | hit
            else:
                veto = name.rlike(rule_pattern(rule.unless))
            cond = cond & ~veto
        value = F.lit(rule.category_id)
        result = F.when(cond, value) if result is None else result.when(cond, value)
    return result.otherwise(F.lit(None).cast("int"))


def strip_text(col: Column) -> Column:
    """Trim Unicode white space at both ends."""
    ws = whitespace_class()
    return F.regexp_replace(col, f"^{ws}+|{ws}+\\z", "")


def label_contains(label: Column) -> Column:
    """Category id of the first ordered key contained in the lower-cased label."""
    key = strip_text(F.lower(label))
    result = None
    for sub, cat in LABEL_SUBSTRINGS:
        cond = F.instr(key, sub) > 0
        result = F.when(cond, F.lit(cat)) if result is None else result.when(cond, F.lit(cat))
    result = result.otherwise(F.lit(None).cast("int"))
    return F.when(label.isNull() | (label == ""), F.lit(None).cast("int")).otherwise(result)


def _literal_map(mapping, key_type):
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k).cast(key_type), F.lit(v)]
    return F.create_map(*pairs)


def label_exact(label: Column) -> Column:
    """Category id by exact label, then integer code, then padded code."""
    key = strip_text(F.lower(label))
    exact = F.try_element_at(_literal_map(LABEL_EXACT, "string"), key)
    integer = F.when(
        key.rlike(r"^[0-9]+\z"),
        F.try_element_at(
            _literal_map(LABEL_INTEGER_CODES, "bigint"), key.try_cast("bigint")
        ),
    )
    padded = F.try_element_at(_literal_map(LABEL_PADDED_CODES, "string"), key)
    found = F.coalesce(exact, integer, padded).cast("int")
    return F.when(label.isNull() | (label == ""), F.lit(None).cast("int")).otherwise(found)


def product_type(label: Column, category_id: Column) -> Column:
    """Product type from the category id, else from label substrings."""
    key = F.lower(F.coalesce(label, F.lit("")))
    result = None
    for cat, kind in TYPE_BY_CATEGORY.items():
        cond = category_id == cat
        result = F.when(cond, kind) if result is None else result.when(cond, kind)
    for kind, members in TYPE_BY_LABEL:
        cond = None
        for m in members:
            hit = F.instr(key, m) > 0
            cond = hit if cond is None else cond | hit
        result = result.when(cond, kind)
    return result.otherwise(DEFAULT_TYPE)


def classify_sync(name_norm: Column, label: Column) -> Column:
    """Catalogue-sync category: name rules on the key, else label substrings."""
    by_name = classify_by_name(name_norm, SYNC_RULES)
    return F.when(label.isNull() | (label == ""), F.lit(None).cast("int")).otherwise(
        F.coalesce(
            F.when(F.coalesce(name_norm, F.lit("")) != "", by_name), label_contains(label)
        )
    )


def classify_migration(name: Column, label: Column) -> Column:
    """Migration category: rules on the accented upper-cased name, else exact maps."""
    upper = F.upper(name)
    by_name = classify_by_name(upper, MIGRATION_RULES)
    return F.when(label.isNull() | (label == ""), F.lit(None).cast("int")).otherwise(
        F.coalesce(F.when(F.coalesce(upper, F.lit("")) != "", by_name), label_exact(label))
    )


def classify_repair(name: Column, profile: str = "v2") -> Column:
    """Category from the name alone by a repair profile (``'v1'`` or ``'v2'``)."""
    rules = PROFILES[profile]
    upper = F.upper(name)
    return F.when(name.isNull() | (name == ""), F.lit(None).cast("int")).otherwise(
        classify_by_name(upper, rules)
    )
